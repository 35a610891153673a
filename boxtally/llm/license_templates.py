"""Default license notice and license text templates for the license scanner."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text variant. A match must contain the ``required`` words, which distinguish similar licenses."""

    license: str
    text: str
    required: str = ""


# Common license names as they appear in one-line notices, with the keywords that identify each.
LICENSE_NAMES = (
    Template("MIT", "the MIT License", "MIT"),
    Template("ISC", "the ISC License", "ISC"),
    Template("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    Template("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    Template("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    Template("MPL-2.0", "the Mozilla Public License, version 2.0", "Mozilla 2"),
    Template("GPL-2.0", "the GNU General Public License, version 2", "GNU 2"),
    Template("GPL-3.0", "the GNU General Public License, version 3", "GNU 3"),
    Template(
        "LGPL-2.1", "the GNU Lesser General Public License, version 2.1", "Lesser 2 1"
    ),
    Template(
        "LGPL-3.0", "the GNU Lesser General Public License, version 3", "Lesser 3"
    ),
    Template(
        "AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero 3"
    ),
    Template("CC0-1.0", "CC0 1.0", "CC0"),
)

# Creative Commons 4.0 licenses, mapping short names to long names.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Published license grants and standard file headers.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at"""
MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at"""
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} General Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""
UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means."""

TEMPLATES = (
    *(
        Template(name.license, f"under {name.text}", name.required)
        for name in LICENSE_NAMES
    ),
    *(
        Template(f"CC-{short}-4.0", f"under CC {short} 4.0", f"CC {short} 4")
        for short in CREATIVE_COMMONS
    ),
    *(
        Template(f"CC-{short}-4.0", f"Creative Commons {long} 4.0", f"{long} 4")
        for short, long in CREATIVE_COMMONS.items()
    ),
    Template("All-Rights-Reserved", "All rights reserved"),
    Template("MIT", MIT_GRANT),
    Template("ISC", ISC_GRANT),
    Template("BSD-2-Clause", BSD_GRANT),
    Template("BSD-3-Clause", f"{BSD_GRANT} {BSD_THIRD_CLAUSE}", "endorse"),
    Template("Apache-2.0", APACHE_HEADER, "Apache 2"),
    Template("MPL-2.0", MOZILLA_HEADER, "Mozilla 2"),
    Template("GPL-2.0", GNU_HEADER.format(kind="", version="2"), "2"),
    Template("GPL-3.0", GNU_HEADER.format(kind="", version="3"), "3"),
    Template("LGPL-2.1", GNU_HEADER.format(kind="Lesser", version="2.1"), "Lesser 2 1"),
    Template("LGPL-3.0", GNU_HEADER.format(kind="Lesser", version="3"), "Lesser 3"),
    Template("AGPL-3.0", GNU_HEADER.format(kind="Affero", version="3"), "Affero 3"),
    Template("Unlicense", UNLICENSE_GRANT),
)

SELECT month_label, unnest(['new_gift', 'new_self']) AS metric, unnest([new_gift, new_self]) AS value FROM $term_pivot

FROM $live_subs_us UNION ALL FROM $live_subs_eu UNION ALL FROM $live_subs_fr UNION ALL FROM $calendar_kpis

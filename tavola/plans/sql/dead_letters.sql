-- dead_letters
WITH {bus_events}
SELECT topic, "partition", "offset", outcome AS reason, "value" FROM classified
WHERE outcome NOT IN ('valid', 'ignored')

-- stream_dead_letters
WITH {bus_events}
SELECT topic, "partition", "offset", outcome AS reason FROM classified WHERE outcome NOT IN ('valid', 'ignored')

-- The landing rows that have an id, with their device normalised and their client spelled out.
SELECT * EXCLUDE (client_info, play_tags) REPLACE (upper(trim(device_type, ' ')) AS device_type),
    client_info.os_name AS os_name,
    upper(trim(l.device_type, ' ')) || '/' || client_info.os_name AS client_label,
    coalesce(list_contains(play_tags, 'offline'), false) AS is_offline
FROM stream_landing l
WHERE stream_id IS NOT NULL

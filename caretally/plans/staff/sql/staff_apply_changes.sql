SELECT * EXCLUDE (is_deleted) FROM {{stream_staff_replica}} WHERE NOT is_deleted

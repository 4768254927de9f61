SELECT *, make_timestamp(epoch_s * 1000000) AS event_time FROM access_log

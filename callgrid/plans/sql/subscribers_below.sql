-- subscribers_below
SELECT subscriber_id, tarif FROM subscribers WHERE subscriber_id < 7000100000000

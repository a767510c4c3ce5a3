-- subscribers_named
SELECT subscriber_id, tarif FROM subscribers WHERE tarif.name = 'Dunach'

SELECT * FROM dim_customer WHERE lower(strip_accents(customer)) = lower(strip_accents('orbit megastore'))

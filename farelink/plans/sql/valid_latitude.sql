SELECT * FROM taxi_trips WHERE pickup_latitude <> 0 AND NOT isnan(pickup_latitude) AND pickup_latitude BETWEEN -90 AND 90

"""Jobs that create the tables and load fetched records into them."""

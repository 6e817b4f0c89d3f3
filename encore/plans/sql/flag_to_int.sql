SELECT zipcode, COALESCE(CAST(decommisioned AS INTEGER), -1) AS decommissioned FROM zipcodes

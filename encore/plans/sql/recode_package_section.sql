SELECT account_id, season, location,
       CASE package WHEN 'Quartet CC' THEN 'Quartet' WHEN 'Quartet B' THEN 'Quartet' WHEN 'Quartet A' THEN 'Quartet'
                    WHEN 'Trio A' THEN 'Trio' WHEN 'Trio B' THEN 'Trio' ELSE package END AS package,
       CASE section WHEN 'Premium Orchestra' THEN 'Orchestra' WHEN 'Orchestra Rear' THEN 'Orchestra'
                    WHEN 'Orchestra Front' THEN 'Orchestra' WHEN 'Balcony Front' THEN 'Balcony'
                    WHEN 'Balcony Rear' THEN 'Balcony' WHEN 'Boxes House Right' THEN 'Box'
                    WHEN 'Boxes House left' THEN 'Box' ELSE section END AS section
FROM subscriptions

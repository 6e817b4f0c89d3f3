SELECT t.account_id, t.price_level, t.no_seats, t.marketing_source, t.season, t.location, t."set",
       t.multiple_tickets, c.who
FROM tickets t JOIN concerts c ON t.season IS NOT DISTINCT FROM c.season AND t."set" IS NOT DISTINCT FROM c."set"
                              AND t.location IS NOT DISTINCT FROM c.location

-- Distinct delays joined to their shipment and carrier, per carrier and cause.
WITH s AS (SELECT DISTINCT ON (shipment_id) * FROM shipments),
d AS (SELECT DISTINCT ON (delay_id) * FROM delays)
SELECT c.carrier_id, d.delay_reason, count(*) AS incidents, sum(d.delay_days) AS delay_days, sum(d.delay_cost) AS delay_cost
FROM d JOIN s ON d.shipment_id = s.shipment_id JOIN carriers c ON s.carrier_id = c.carrier_id
GROUP BY 1, 2

-- Per dispatch month: shipments entered more than 7 days after dispatch and
-- cost rows booked more than 60 days after dispatch.
WITH s AS (SELECT DISTINCT ON (shipment_id) * FROM shipments),
m AS (
  SELECT CAST(date_trunc('month', shipment_date) AS DATE) AS month, count(*) AS shipments,
         count(*) FILTER (WHERE CAST(created_at AS DATE) - shipment_date > 7) AS late_entered_shipments
  FROM s GROUP BY 1
),
c AS (
  SELECT CAST(date_trunc('month', s.shipment_date) AS DATE) AS month, count(*) AS cost_rows,
         count(*) FILTER (WHERE CAST(co.recorded_at AS DATE) - s.shipment_date > 60) AS late_booked_cost_rows
  FROM costs co JOIN s ON co.shipment_id = s.shipment_id GROUP BY 1
)
SELECT m.month, m.shipments, m.late_entered_shipments,
       COALESCE(c.cost_rows, 0) AS cost_rows, COALESCE(c.late_booked_cost_rows, 0) AS late_booked_cost_rows
FROM m LEFT JOIN c ON m.month = c.month

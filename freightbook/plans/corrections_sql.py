"""DuckDB statements that state what the correction jobs return, over views named like the tables.

Written from the rules, not from the Spark plans: correlated subqueries and plain joins
where the plans aggregate first.
"""

from __future__ import annotations

from freightbook.plans import duckdb_sql as sql
from freightbook.plans.duckdb_sql import BILLABLE, exact_share, month, plate_key, tracker_key, trip_of

UNREPORTED_SHIPMENTS = f"""
WITH flagged AS (
  SELECT id, amount_receivable, ts IS NULL AS no_date,
    NOT EXISTS (FROM branch b WHERE b.id = s.branch_id) AS no_branch,
    NOT EXISTS (FROM shipment_config_link l JOIN shipment_config c ON c.id = l.config_id WHERE l.shipment_id = s.id) AS no_config,
    NOT EXISTS (FROM party p WHERE p.id = s.customer_id AND p.trade_name IS NOT NULL) AS no_customer
  FROM shipment s WHERE {BILLABLE})
FROM flagged WHERE no_date OR no_branch OR no_config OR no_customer"""

DOUBLE_BILLED_SHIPMENTS = f"""
WITH s AS (SELECT id, waybill_id, {trip_of('note')} AS trip_id, customer_id, amount_receivable FROM shipment
           WHERE {BILLABLE} AND amount_receivable > 0),
found AS (
  SELECT id,
    (SELECT min(o.id) FROM s o WHERE o.waybill_id = s.waybill_id AND o.id < s.id) AS same_waybill_as,
    (SELECT min(o.id) FROM s o WHERE o.trip_id = s.trip_id AND o.customer_id = s.customer_id
       AND o.amount_receivable = s.amount_receivable AND o.id < s.id) AS same_trip_as,
    amount_receivable
  FROM s)
FROM found WHERE same_waybill_as IS NOT NULL OR same_trip_as IS NOT NULL"""

_SHARES = ", ".join(
    f"CAST(coalesce(sum(share) FILTER (component_id = {c}), 0) AS DECIMAL(38,9)) AS {name}"
    for c, name in ((1, "freight"), (2, "toll"), (3, "tax"), (4, "other"), (7, "unloading"), (22, "overnight"))
)
POSTING_TOTALS = f"""
WITH labels AS ({sql.POSTING_LABEL}),
s AS (SELECT shipment.id, {month('ts')} AS month, amount_receivable, operation, posting_label
      FROM shipment JOIN labels USING (id) WHERE {BILLABLE} AND ts IS NOT NULL),
shares AS (
  SELECT s.*, component_id, {exact_share('c.amount', 'l.leg_total', 's.amount_receivable')} AS share
  FROM s LEFT JOIN (SELECT DISTINCT shipment_id, plate, leg_total FROM road_leg) l ON l.shipment_id = s.id
  LEFT JOIN (SELECT DISTINCT shipment_id, component_id, amount FROM charge) c ON c.shipment_id = l.shipment_id)
SELECT month, operation, posting_label, count(DISTINCT id) AS shipments, {_SHARES}
FROM shares GROUP BY ALL"""

MISSING_TRIP_SUGGESTIONS = f"""
WITH checks AS ({sql.PLATE_RECONCILIATION}),
legs AS (
  SELECT leg_id, c.shipment_id, check_code, {plate_key('l.plate')} AS plate, CAST(s.ts AS DATE) AS day
  FROM checks c JOIN road_leg l ON l.id = c.leg_id JOIN shipment s ON s.id = c.shipment_id
  WHERE check_code IN ('no_trip', 'trip_not_found')),
trips AS (SELECT row_no, {plate_key('plate')} AS plate, {tracker_key('trip_id')} AS trip, CAST(started_at AS DATE) AS day FROM tracker_trip)
SELECT leg_id, shipment_id, check_code, row_no AS suggested_row_no, trip AS suggested_trip, CAST(t.day - legs.day AS INTEGER) AS days_apart
FROM legs LEFT JOIN trips t ON t.plate = legs.plate AND t.trip IS NOT NULL AND t.day IS NOT NULL AND legs.day IS NOT NULL
WHERE legs.plate NOT IN ('', 'NAN')
QUALIFY row_number() OVER (PARTITION BY leg_id ORDER BY abs(t.day - legs.day), row_no) = 1"""

UNBILLED_TRACKER_TRIPS = f"""
WITH trips AS (SELECT {tracker_key('trip_id')} AS trip_key, row_no AS first_row_no, {plate_key('plate')} AS plate, started_at, status FROM tracker_trip)
FROM trips WHERE trip_key IS NOT NULL AND trip_key NOT IN (SELECT CAST(trip AS VARCHAR) FROM (SELECT {trip_of('note')} AS trip FROM shipment) WHERE trip IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY trip_key ORDER BY first_row_no) = 1"""

INVOICE_RECONCILIATION = f"""
WITH latest AS ({sql.SHIPMENT_LATEST_INVOICE}),
billed AS (
  SELECT b.invoice_id, count(i.id) AS installments, coalesce(sum(i.amount), 0) AS invoiced_amount
  FROM (SELECT DISTINCT * FROM invoice_installment) b LEFT JOIN installment i ON i.id = b.installment_id GROUP BY 1),
listed AS (
  SELECT invoice_id, count(*) AS shipments, coalesce(sum(amount_receivable), 0) AS reported_amount
  FROM latest JOIN shipment USING (id) WHERE {BILLABLE} GROUP BY 1)
SELECT invoice_id, installments, CAST(invoiced_amount AS DECIMAL(25,2)) AS invoiced_amount, coalesce(shipments, 0) AS shipments,
       CAST(coalesce(reported_amount, 0) AS DECIMAL(25,2)) AS reported_amount,
       CAST(invoiced_amount - coalesce(reported_amount, 0) AS DECIMAL(25,2)) AS difference
FROM billed LEFT JOIN listed USING (invoice_id)"""

BILLING_WORKLIST = f"""
WITH unreported AS ({UNREPORTED_SHIPMENTS}), waybills AS ({sql.SHIPMENT_WAYBILL_BRANCH}), lines AS ({sql.LEGS_WITHOUT_BUSINESS_LINE}),
charges AS ({sql.DUPLICATE_CHARGE_COMPONENTS}), conflicts AS ({sql.ZERO_RECEIVABLE_CONFLICTS}), labels AS ({sql.POSTING_LABEL}),
checks AS ({sql.PLATE_RECONCILIATION}), latest AS ({sql.SHIPMENT_LATEST_INVOICE}),
codes AS (SELECT shipment_id, list(DISTINCT check_code) AS found FROM checks GROUP BY 1),
flagged AS (
  SELECT s.id, customer_id, amount_receivable, latest.invoice_id,
    s.id IN (SELECT id FROM unreported) AS unreported,
    s.id IN (SELECT id FROM waybills WHERE waybill_no IS NULL) AS no_waybill,
    s.id NOT IN (SELECT shipment_id FROM road_leg WHERE shipment_id IS NOT NULL) AS no_leg,
    s.id IN (SELECT shipment_id FROM lines) AS no_business_line,
    s.id IN (SELECT shipment_id FROM charges WHERE component_id IN {sql.COMPONENT_IDS}) AS repeated_charge,
    s.id IN (SELECT id FROM conflicts) AS zero_receivable,
    s.id IN (SELECT id FROM labels WHERE operation <> 'NÃO DEFINIDO' AND posting_label = 'NÃO DEFINIDO') AS no_label,
    list_contains(found, 'no_trip') AS no_trip, list_contains(found, 'no_plate') AS no_plate,
    list_contains(found, 'trip_not_found') AS trip_not_found, list_contains(found, 'mismatch') AS mismatch
  FROM shipment s JOIN latest USING (id) JOIN codes ON codes.shipment_id = s.id WHERE {BILLABLE})
FROM flagged WHERE unreported OR no_waybill OR no_leg OR no_business_line OR repeated_charge OR zero_receivable OR no_label
  OR no_trip OR no_plate OR trip_not_found OR mismatch"""

INVOICE_CORRECTION_GROUPS = """
WITH RECURSIVE billed AS (
  SELECT DISTINCT invoice_id, i.id, receivable_id, amount FROM invoice_installment b JOIN installment i ON i.id = b.installment_id),
reach AS (
  SELECT DISTINCT invoice_id, invoice_id AS other FROM invoice_installment
  UNION
  SELECT r.invoice_id, b.invoice_id FROM reach r JOIN billed a ON a.invoice_id = r.other
  JOIN billed b ON b.id = a.id OR b.receivable_id = a.receivable_id),
groups AS (SELECT invoice_id, min(other) AS group_id, count(*) AS invoices FROM reach GROUP BY 1),
parts AS (SELECT DISTINCT group_id, id, receivable_id, amount FROM billed JOIN groups USING (invoice_id))
SELECT invoice_id, group_id, invoices,
  CAST(coalesce((SELECT sum(amount) FROM parts p WHERE p.group_id = g.group_id), 0) AS DECIMAL(25,2)) AS invoiced_amount,
  (SELECT count(*) FROM shipment s WHERE s.receivable_id IN (SELECT receivable_id FROM parts p WHERE p.group_id = g.group_id)) AS shipments
FROM groups g"""

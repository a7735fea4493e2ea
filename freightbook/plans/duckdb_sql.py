"""DuckDB statements that state what each job returns, over views named like the tables.

They are written independently of the Spark plans (plain joins, correlated
subqueries, regular expressions of DuckDB's engine) and serve as the tests'
second opinion.  DuckDB's ``\\s`` misses Unicode blanks, so ``WS`` spells the
white-space class out; its engine has no look-around, so word tests split
the note into words instead.  Statements on the audit and order of a report read
the billing report itself from a view named ``report``.
"""

from __future__ import annotations

# Unicode white space as Java's (?U)\s sees it.
WS = r"[\s\x{0B}\x{85}\p{Z}]"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def plate_key(expr: str) -> str:
    return f"replace(replace(upper({strip(f'coalesce({expr}, {chr(39)}{chr(39)})')}), ' ', ''), '-', '')"


def trip_of(expr: str) -> str:
    return f"TRY_CAST(regexp_extract({expr}, 'VG{WS}*[-–]{WS}*([0-9]+)', 1) AS BIGINT)"


def money(expr: str) -> str:
    return f"translate(format('{{:,.2f}}', coalesce(CAST({expr} AS DOUBLE), 0.0)), ',.', '.,')"


def note_key(expr: str) -> str:
    return f"CASE WHEN {expr} IS NULL THEN 'NAN' ELSE {strip(f'upper({expr})')} END"


def tracker_key(expr: str) -> str:
    t = strip(expr)
    whole = f"ltrim(regexp_extract({t}, '^([0-9]*)', 1), '0')"
    frac = f"rtrim(regexp_extract({t}, '\\.([0-9]*)$', 1), '0')"
    return (
        f"CASE WHEN regexp_full_match({t}, '([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"THEN (CASE WHEN {whole} = '' THEN '0' ELSE {whole} END) || {frac} END"
    )


def exact_share(amount: str, part: str, whole: str) -> str:
    """amount * part / whole as DECIMAL(38,9), rounded half away from zero, in integer cents."""
    a = f"CAST(round({amount} * 100) AS HUGEINT)"
    p = f"CAST(round({part} * 100) AS HUGEINT)"
    w = f"CAST(round({whole} * 100) AS HUGEINT)"
    q = f"(sign({a} * {p} * {w}) * ((abs({a} * {p}) * 10000000 + abs({w}) // 2) // abs({w})))"
    return (
        f"CASE WHEN {part} IS NULL OR {part} = 0 OR {amount} IS NULL OR {whole} IS NULL OR {whole} = 0 "
        f"THEN CAST(0 AS DECIMAL(38,9)) "
        f"ELSE CAST(CAST({q} AS DECIMAL(38,0)) * CAST(0.000000001 AS DECIMAL(10,9)) AS DECIMAL(38,9)) END"
    )


def month(expr: str) -> str:
    return f"CAST(date_trunc('month', {expr}) AS DATE)"


BILLABLE = "status IN ('01', '02')"
COMPONENT_IDS = "(1, 2, 3, 4, 7, 22)"

# Tracker export reduced to one row per trip key (first row by row_no).
SNAPSHOT = f"""
snap AS (
    SELECT trip_key, min(row_no) AS first_row_no, arg_min(p, row_no) AS plate,
           count(*) AS rows_with_key, count(DISTINCT p) > 1 AS plates_differ
    FROM (SELECT row_no, {tracker_key('trip_id')} AS trip_key, {plate_key('plate')} AS p FROM tracker_trip)
    WHERE trip_key IS NOT NULL
    GROUP BY trip_key
)"""

# Operation rules of the standard audit keyed by branch tax id and party label.
RULES = """
rules AS (
    SELECT b.tax_id AS branch_tax_id, substr(p.trade_name || ' ' || p.tax_id, 1, 100) AS customer_label,
           x.operation, x.suffix, x.flag
    FROM (VALUES (1, 1001, 'CHOCOLATE PO MATRIZ - SP', 'MATRIZ SP - CHOCOLATE', true),
                 (1, 1002, 'CACAU PO MATRIZ - SP', 'CACAU PO MATRIZ - SP', true),
                 (2, 1001, 'CHOCOLATE PO FILIAL - MG', 'CHOCOLATE PO FILIAL - MG', false),
                 (2, 1002, 'CACAU PO FILIAL - MG', 'CACAU PO FILIAL - MG', false)) x(bid, pid, operation, suffix, flag)
    LEFT JOIN branch b ON b.id = x.bid
    LEFT JOIN party p ON p.id = x.pid
)"""


def posting(op: str, note: str, suffix: str, flag: str) -> str:
    k = note_key(note)
    words = f"string_split_regex({k}, '{WS}+')"
    pos = f"list_position(({words})[2:], 'VG')"
    word = f"CASE WHEN coalesce({pos}, 0) > 0 THEN ({words})[{pos}] END"
    return (
        f"CASE WHEN {op} IS NULL OR {op} = 'NÃO DEFINIDO' THEN 'NÃO DEFINIDO' "
        f"WHEN starts_with({k}, 'ISENÇÃO') OR (coalesce({flag}, false) AND starts_with({k}, 'VG')) THEN 'VIAGEM ' || {suffix} "
        f"WHEN {word} IS NOT NULL THEN {word} || ' ' || {suffix} "
        f"ELSE 'NÃO DEFINIDO' END"
    )


def check(trip: str, plate: str, matched: str, tplate: str) -> str:
    pk = plate_key(plate)
    return (
        f"CASE WHEN {trip} IS NULL THEN 'no_trip' WHEN {pk} = '' OR {pk} = 'NAN' THEN 'no_plate' "
        f"WHEN NOT {matched} THEN 'trip_not_found' WHEN {tplate} = {pk} THEN 'ok' ELSE 'mismatch' END"
    )


def message(code: str, tplate: str) -> str:
    return (
        f"CASE {code} WHEN 'no_trip' THEN 'Viagem não encontrada na observação' "
        f"WHEN 'no_plate' THEN 'Placa não informada no ERP' "
        f"WHEN 'trip_not_found' THEN 'Viagem não encontrada no Tracker' "
        f"WHEN 'ok' THEN 'Placa ok no Tracker' "
        f"ELSE 'Placa ' || coalesce({tplate}, '') || ' encontrada no Tracker' END"
    )


SHIPMENT_STATUS_FILTER = f"SELECT id, status FROM shipment WHERE {BILLABLE}"

SHIPMENT_PERIOD_FILTER = """
SELECT id, CAST(ts AS DATE) AS shipment_day FROM shipment
WHERE CAST(ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'"""

CUSTOMER_NAME_SEARCH = "SELECT id, trade_name FROM party WHERE contains(lower(trade_name), lower('tupiranga'))"

SHIPMENT_ORPHANS = """
SELECT * FROM (
    SELECT id,
        branch_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM branch b WHERE b.id = s.branch_id) AS branch_missing,
        customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM party p WHERE p.id = s.customer_id) AS customer_missing,
        waybill_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM waybill w WHERE w.id = s.waybill_id) AS waybill_missing,
        business_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM business_type t WHERE t.id = s.business_type_id)
            AS business_type_missing
    FROM shipment s)
WHERE branch_missing OR customer_missing OR waybill_missing OR business_type_missing"""

SHIPMENT_LEG_FANOUT = """
SELECT s.id AS shipment_id, l.id AS leg_id, l.plate, l.leg_total
FROM shipment s LEFT JOIN road_leg l ON l.shipment_id = s.id"""

LEG_VEHICLE_MATCH = "SELECT l.id AS leg_id, v.id AS vehicle_id FROM road_leg l LEFT JOIN vehicle v ON v.plate = l.plate"

LEG_BUSINESS_LINE = """
SELECT l.id AS leg_id, v.id AS vehicle_id, va.business_type_id, va.valid_from, bt.name AS business_line
FROM road_leg l
JOIN shipment s ON s.id = l.shipment_id
LEFT JOIN vehicle v ON v.plate = l.plate
LEFT JOIN vehicle_assignment va ON va.vehicle_id = v.id AND va.valid_from <= CAST(s.ts AS DATE)
     AND (va.valid_to >= CAST(s.ts AS DATE) OR va.valid_to IS NULL)
LEFT JOIN business_type bt ON bt.id = va.business_type_id"""

SHIPMENT_OPERATING_SITE = """
SELECT s.id, bt.name AS operating_site FROM shipment s LEFT JOIN business_type bt ON bt.id = s.business_type_id"""

SHIPMENT_WAYBILL_BRANCH = """
SELECT s.id, w.waybill_no, b.tax_id AS branch_tax_id
FROM shipment s LEFT JOIN waybill w ON w.id = s.waybill_id LEFT JOIN branch b ON b.id = w.branch_id"""

SHIPMENT_LATEST_INVOICE = """
SELECT s.id, (SELECT max(ii.invoice_id) FROM invoice_installment ii JOIN installment i ON i.id = ii.installment_id
              WHERE i.receivable_id = s.receivable_id) AS invoice_id
FROM shipment s"""

SHIPMENT_CUSTOMER_LABEL = """
SELECT s.id, substr(p.trade_name || ' ' || p.tax_id, 1, 100) AS customer_label
FROM shipment s LEFT JOIN party p ON p.id = s.customer_id"""

LEG_CHARGE_PRORATION = f"""
SELECT l.id AS leg_id, l.shipment_id, c.component_id, c.amount,
       {exact_share('c.amount', 'l.leg_total', 's.amount_receivable')} AS share
FROM road_leg l
JOIN shipment s ON s.id = l.shipment_id
JOIN charge c ON c.shipment_id = l.shipment_id AND c.component_id IN {COMPONENT_IDS}"""

MONEY_TEXT_FORMAT = f"SELECT shipment_id, component_id, amount, {money('amount')} AS amount_text FROM charge"

NOTE_TRIP_EXTRACT = f"SELECT id, {trip_of('note')} AS trip_id FROM shipment"

NOTE_SERVICE_DAY = r"""
SELECT id, coalesce(nullif(regexp_extract(note, '\*([0-9]{2}/[0-9]{2})', 1), ''), strftime(ts, '%d/%m')) AS service_day
FROM shipment"""

SHIPMENT_DATE_TEXT = "SELECT id, strftime(ts, '%d-%m-%Y') AS shipment_date FROM shipment"

PLATE_NORMALIZE = f"""
SELECT plate AS raw_plate, {plate_key('plate')} AS plate_key
FROM (SELECT plate FROM road_leg UNION SELECT plate FROM vehicle UNION SELECT plate FROM tracker_trip)
WHERE plate IS NOT NULL"""

TRACKER_TRIP_KEY = f"SELECT row_no, {tracker_key('trip_id')} AS trip_key FROM tracker_trip"

NOTE_MARKER_WORD = f"""
SELECT id, note_key,
       CASE WHEN coalesce(list_position(w[2:], 'VG'), 0) > 0 THEN w[list_position(w[2:], 'VG')] END AS marker_word
FROM (SELECT id, {note_key('note')} AS note_key, string_split_regex({note_key('note')}, '{WS}+') AS w FROM shipment)"""

_OPERATIONS = f"""
WITH {RULES.strip()},
ops AS (
    SELECT s.id, s.note, b.tax_id AS branch_tax_id, substr(p.trade_name || ' ' || p.tax_id, 1, 100) AS customer_label
    FROM shipment s
    LEFT JOIN waybill w ON w.id = s.waybill_id
    LEFT JOIN branch b ON b.id = w.branch_id
    LEFT JOIN party p ON p.id = s.customer_id
),
resolved AS (
    SELECT ops.*, coalesce(r.operation, 'NÃO DEFINIDO') AS operation, r.suffix, r.flag
    FROM ops LEFT JOIN rules r ON r.branch_tax_id = ops.branch_tax_id AND r.customer_label = ops.customer_label
)"""

OPERATION_LOOKUP = _OPERATIONS + "\nSELECT id, branch_tax_id, customer_label, operation FROM resolved"

POSTING_LABEL = _OPERATIONS + f"\nSELECT id, operation, {posting('operation', 'note', 'suffix', 'flag')} AS posting_label FROM resolved"

TRACKER_SNAPSHOT_PREPARE = f"WITH {SNAPSHOT.strip()}\nSELECT trip_key, first_row_no, plate, rows_with_key, plates_differ FROM snap"

TRACKER_TRIP_LOOKUP = f"""
WITH {SNAPSHOT.strip()},
s AS (SELECT id, {trip_of('note')} AS trip_id FROM shipment)
SELECT s.id, s.trip_id, snap.trip_key IS NOT NULL AS matched, snap.first_row_no, snap.plate AS tracker_plate
FROM s LEFT JOIN snap ON snap.trip_key = CAST(s.trip_id AS VARCHAR)
WHERE s.trip_id IS NOT NULL"""

_RECONCILED = f"""
WITH {SNAPSHOT.strip()},
f AS (
    SELECT s.id AS shipment_id, l.id AS leg_id, l.plate, {trip_of('s.note')} AS trip_id
    FROM shipment s LEFT JOIN road_leg l ON l.shipment_id = s.id
),
c AS (
    SELECT f.*, snap.trip_key IS NOT NULL AS matched, snap.plate AS tracker_plate
    FROM f LEFT JOIN snap ON snap.trip_key = CAST(f.trip_id AS VARCHAR)
),
checked AS (
    SELECT *, {check('trip_id', 'plate', 'matched', 'tracker_plate')} AS check_code FROM c
)"""

PLATE_RECONCILIATION = (
    _RECONCILED
    + f"\nSELECT shipment_id, leg_id, trip_id, check_code, {message('check_code', 'tracker_plate')} AS plate_check FROM checked"
)

RECONCILIATION_STATUS_COUNTS = (
    _RECONCILED
    + f"""
SELECT plate_check, check_code, count(*) AS row_count
FROM (SELECT check_code, {message('check_code', 'tracker_plate')} AS plate_check FROM checked)
GROUP BY plate_check, check_code"""
)

UNMATCHED_TRIPS = f"""
WITH s AS (SELECT {trip_of('note')} AS trip_id, ts FROM shipment),
k AS (SELECT {tracker_key('trip_id')} AS trip_key FROM tracker_trip)
SELECT trip_id, count(*) AS shipments, min(ts) AS first_ts
FROM s
WHERE trip_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM k WHERE k.trip_key = CAST(s.trip_id AS VARCHAR))
GROUP BY trip_id"""

_AUDITED = f"""
WITH {RULES.strip()},
{SNAPSHOT.strip()},
a AS (
    SELECT report.*, coalesce(r.operation, 'NÃO DEFINIDO') AS operation, r.suffix, r.flag,
           snap.trip_key IS NOT NULL AS matched, snap.plate AS tracker_plate
    FROM report
    LEFT JOIN rules r ON r.branch_tax_id = report.branch_tax_id AND r.customer_label = report.customer_label
    LEFT JOIN snap ON snap.trip_key = CAST(report.trip_id AS VARCHAR)
),
b AS (
    SELECT a.*, {posting('operation', 'note', 'suffix', 'flag')} AS posting_label,
           {check('trip_id', 'plate', 'matched', 'tracker_plate')} AS check_code
    FROM a
),
audited AS (
    SELECT shipment_date, waybill_no, business_line, operating_site, customer_label, plate, leg_total,
           freight, toll, tax, other, unloading, overnight, invoice_id, branch_tax_id, note, trip_id, service_day,
           operation, posting_label, {message('check_code', 'tracker_plate')} AS plate_check, check_code
    FROM b
)"""

BILLING_AUDIT = _AUDITED + """
SELECT * EXCLUDE (check_code) FROM audited"""

BILLING_AUDIT_SUMMARY = _AUDITED + """
SELECT count(*) AS report_rows, count(trip_id) AS trips_found,
       count(*) FILTER (WHERE check_code = 'ok') AS plates_ok,
       count(*) FILTER (WHERE check_code = 'trip_not_found') AS trip_not_in_tracker,
       count(*) FILTER (WHERE check_code = 'no_trip') AS trip_not_in_note,
       count(*) FILTER (WHERE check_code = 'no_plate') AS plate_missing,
       count(*) FILTER (WHERE check_code = 'mismatch') AS plate_mismatch
FROM audited"""

AUDIT_LABEL_COUNTS = _AUDITED + """
SELECT operation, posting_label, check_code AS outcome, count(*) AS row_count
FROM audited GROUP BY operation, posting_label, check_code"""

BILLING_REPORT_COVERAGE = f"""
SELECT count(*) AS report_rows, count(trip_id) AS trips_found,
       count(*) FILTER (WHERE regexp_matches(note, '\\*[0-9]{{2}}/[0-9]{{2}}')) AS note_dates_found
FROM report"""


_REPORT_PAIRS = f"""
WITH pairs AS (SELECT shipment_date, waybill_no, count(*) AS row_count FROM report GROUP BY shipment_date, waybill_no)"""

REPORT_ROW_ORDER = _REPORT_PAIRS + """
SELECT shipment_date, waybill_no,
       CAST(1 + coalesce(sum(row_count) OVER (ORDER BY shipment_date ASC NULLS LAST, waybill_no ASC NULLS LAST
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS first_position,
       row_count
FROM pairs"""

NOTE_EXTRACTION_COVERAGE = f"""
SELECT {month('ts')} AS month, count(*) AS shipments, count({trip_of('note')}) AS trips_found,
       count(*) FILTER (WHERE regexp_matches(note, '\\*[0-9]{{2}}/[0-9]{{2}}')) AS note_dates_found
FROM shipment WHERE ts IS NOT NULL GROUP BY 1"""

SERVICE_DAY_DIVERGENCE = f"""
SELECT id, service_day, shipment_day FROM (
    SELECT id, nullif(regexp_extract(note, '\\*([0-9]{{2}}/[0-9]{{2}})', 1), '') AS service_day,
           strftime(ts, '%d/%m') AS shipment_day
    FROM shipment WHERE {BILLABLE} AND ts IS NOT NULL)
WHERE service_day IS NOT NULL AND service_day <> shipment_day"""

VEHICLE_ASSIGNMENT_OVERLAPS = """
WITH v AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY valid_from, valid_to NULLS LAST,
                                 business_type_id NULLS FIRST) AS rn
    FROM vehicle_assignment
    WHERE valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to >= valid_from)
)
SELECT a.vehicle_id, a.valid_from AS first_from, a.valid_to AS first_to, a.business_type_id AS first_business_type_id,
       b.valid_from AS second_from, b.valid_to AS second_to, b.business_type_id AS second_business_type_id,
       CAST(CASE WHEN a.valid_to IS NULL AND b.valid_to IS NULL THEN NULL
            ELSE date_diff('day', greatest(a.valid_from, b.valid_from),
                           least(coalesce(a.valid_to, b.valid_to), coalesce(b.valid_to, a.valid_to))) + 1 END AS INTEGER)
           AS overlap_days
FROM v a JOIN v b ON a.vehicle_id = b.vehicle_id AND a.rn < b.rn
WHERE a.valid_from <= coalesce(b.valid_to, DATE '9999-12-31') AND b.valid_from <= coalesce(a.valid_to, DATE '9999-12-31')"""

LEGS_WITHOUT_BUSINESS_LINE = """
WITH legs AS (
    SELECT l.id AS leg_id, l.shipment_id, l.plate, CAST(s.ts AS DATE) AS d
    FROM road_leg l JOIN shipment s ON s.id = l.shipment_id WHERE s.status IN ('01', '02')
)
SELECT leg_id, shipment_id,
       CASE WHEN plate IS NULL THEN 'no_plate'
            WHEN NOT EXISTS (SELECT 1 FROM vehicle v WHERE v.plate = legs.plate) THEN 'unknown_plate'
            WHEN NOT EXISTS (SELECT 1 FROM vehicle v JOIN vehicle_assignment va ON va.vehicle_id = v.id
                             WHERE v.plate = legs.plate) THEN 'no_assignment'
            ELSE 'out_of_period' END AS reason
FROM legs
WHERE NOT EXISTS (SELECT 1 FROM vehicle v JOIN vehicle_assignment va ON va.vehicle_id = v.id
                  WHERE v.plate = legs.plate AND va.valid_from <= legs.d AND (va.valid_to >= legs.d OR va.valid_to IS NULL))"""

DUPLICATE_FLEET_PLATES = f"""
SELECT plate_key, count(DISTINCT id) AS vehicles, count(DISTINCT plate) AS raw_variants
FROM (SELECT id, plate, {plate_key('plate')} AS plate_key FROM vehicle WHERE plate IS NOT NULL)
GROUP BY plate_key HAVING count(DISTINCT id) >= 2"""

LEG_PLATE_FORMAT_MISSES = f"""
WITH vk AS (SELECT {plate_key('plate')} AS k, id FROM vehicle WHERE plate IS NOT NULL)
SELECT l.plate AS raw_plate, {plate_key('l.plate')} AS plate_key, count(*) AS legs,
       (SELECT count(DISTINCT id) FROM vk WHERE vk.k = {plate_key('l.plate')}) AS vehicle_ids
FROM road_leg l
WHERE l.plate IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicle v WHERE v.plate = l.plate)
GROUP BY l.plate
HAVING (SELECT count(*) FROM vk WHERE vk.k = {plate_key('l.plate')}) > 0"""

VEHICLE_ACTIVE_DAYS = """
WITH m AS (
    SELECT DISTINCT v.id AS vehicle_id, l.id AS leg_id, l.leg_total, CAST(s.ts AS DATE) AS d
    FROM road_leg l JOIN shipment s ON s.id = l.shipment_id JOIN vehicle v ON v.plate = l.plate
    WHERE s.ts IS NOT NULL
)
SELECT vehicle_id, count(DISTINCT d) AS active_days, count(DISTINCT leg_id) AS legs,
       CAST(sum(leg_total) AS DECIMAL(25,2)) AS leg_value
FROM m GROUP BY vehicle_id"""

DUPLICATE_CHARGE_COMPONENTS = """
SELECT shipment_id, component_id, count(*) AS row_count,
       count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) AS distinct_amounts
FROM charge GROUP BY shipment_id, component_id HAVING count(*) >= 2"""

ZERO_RECEIVABLE_CONFLICTS = f"""
SELECT s.id, s.status, s.ts, count(*) AS legs
FROM shipment s JOIN road_leg l ON l.shipment_id = s.id AND l.leg_total IS NOT NULL AND l.leg_total <> 0
WHERE s.amount_receivable = 0
  AND EXISTS (SELECT 1 FROM charge c WHERE c.shipment_id = s.id AND c.component_id IN {COMPONENT_IDS} AND c.amount IS NOT NULL)
GROUP BY s.id, s.status, s.ts"""

PRORATION_RESIDUAL = f"""
WITH shares AS (
    SELECT l.shipment_id, c.component_id, {exact_share('c.amount', 'l.leg_total', 's.amount_receivable')} AS share
    FROM road_leg l JOIN shipment s ON s.id = l.shipment_id
    JOIN charge c ON c.shipment_id = l.shipment_id AND c.component_id IN {COMPONENT_IDS}
    WHERE s.amount_receivable IS NULL OR s.amount_receivable <> 0
),
amounts AS (
    SELECT c.shipment_id, c.component_id, CAST(sum(c.amount) AS DECIMAL(25,2)) AS amount_total
    FROM charge c JOIN shipment s ON s.id = c.shipment_id
    WHERE c.component_id IN {COMPONENT_IDS} AND (s.amount_receivable IS NULL OR s.amount_receivable <> 0)
      AND EXISTS (SELECT 1 FROM road_leg l WHERE l.shipment_id = c.shipment_id)
    GROUP BY c.shipment_id, c.component_id
),
st AS (SELECT shipment_id, component_id, CAST(sum(share) AS DECIMAL(38,9)) AS share_total FROM shares GROUP BY 1, 2)
SELECT a.shipment_id, a.component_id, a.amount_total, st.share_total,
       CAST(a.amount_total - st.share_total AS DECIMAL(38,9)) AS residual
FROM amounts a LEFT JOIN st USING (shipment_id, component_id)"""

CHARGE_COMPONENT_TOTALS = f"""
SELECT c.component_id, {month('s.ts')} AS month, count(*) AS charge_rows, count(DISTINCT c.shipment_id) AS shipments,
       CAST(sum(c.amount) AS DECIMAL(25,2)) AS amount
FROM charge c JOIN shipment s ON s.id = c.shipment_id
WHERE s.ts IS NOT NULL GROUP BY 1, 2"""

FREIGHT_SHARE_BY_TRUCK_MONTH = f"""
WITH q AS (
    SELECT sh.* FROM shipment sh JOIN party p ON p.id = sh.customer_id
    WHERE sh.status IN ('01', '02') AND CAST(sh.ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
      AND sh.branch_id IN (SELECT id FROM branch) AND contains(lower(p.trade_name), lower('tupiranga'))
)
SELECT {month('q.ts')} AS month, {plate_key('l.plate')} AS plate_key,
       CAST(sum({exact_share('c.amount', 'l.leg_total', 'q.amount_receivable')}) AS DECIMAL(38,9)) AS freight_share,
       count(DISTINCT l.id) AS legs, count(DISTINCT q.id) AS shipments
FROM q JOIN road_leg l ON l.shipment_id = q.id JOIN charge c ON c.shipment_id = q.id AND c.component_id = 1
GROUP BY 1, 2"""

TOP_CUSTOMERS_BY_FREIGHT = f"""
WITH per AS (
    SELECT {month('s.ts')} AS month, s.customer_id, CAST(sum(c.amount) AS DECIMAL(25,2)) AS freight
    FROM charge c JOIN shipment s ON s.id = c.shipment_id
    WHERE c.component_id = 1 AND c.amount IS NOT NULL AND s.status IN ('01', '02') AND s.ts IS NOT NULL
      AND s.customer_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT month, CAST(rank AS INTEGER) AS rank, customer_id, freight FROM (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY freight DESC, customer_id ASC) AS rank FROM per)
WHERE rank <= 5"""

RECEIVABLE_BY_SITE_MONTH = f"""
SELECT {month('s.ts')} AS month, bt.name AS operating_site, count(*) AS shipments,
       CAST(sum(s.amount_receivable) AS DECIMAL(25,2)) AS amount
FROM shipment s LEFT JOIN business_type bt ON bt.id = s.business_type_id
WHERE s.status IN ('01', '02') AND s.ts IS NOT NULL GROUP BY 1, 2"""

RECEIVABLE_BY_CUSTOMER_MONTH = f"""
SELECT customer_id, {month('ts')} AS month, count(*) AS shipments, CAST(sum(amount_receivable) AS DECIMAL(25,2)) AS amount
FROM shipment WHERE {BILLABLE} AND ts IS NOT NULL GROUP BY 1, 2"""

UNINVOICED_RECEIVABLES = f"""
SELECT {month('s.ts')} AS month, count(*) AS shipments,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM installment i WHERE i.receivable_id = s.receivable_id))
           AS without_installments,
       CAST(sum(s.amount_receivable) AS DECIMAL(25,2)) AS amount
FROM shipment s
WHERE s.status IN ('01', '02') AND s.ts IS NOT NULL AND s.receivable_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM invoice_installment ii JOIN installment i ON i.id = ii.installment_id
                  WHERE i.receivable_id = s.receivable_id)
GROUP BY 1"""

INVOICE_REISSUES = """
SELECT ii.installment_id, i.receivable_id, count(DISTINCT ii.invoice_id) AS invoices, max(ii.invoice_id) AS latest_invoice
FROM invoice_installment ii JOIN installment i ON i.id = ii.installment_id
GROUP BY ii.installment_id, i.receivable_id HAVING count(DISTINCT ii.invoice_id) >= 2"""

WAYBILL_NUMBER_DUPLICATES = """
SELECT branch_id, waybill_no, count(DISTINCT id) AS waybills, min(issued_at) AS first_issued, max(issued_at) AS last_issued
FROM waybill WHERE branch_id IS NOT NULL AND waybill_no IS NOT NULL
GROUP BY branch_id, waybill_no HAVING count(DISTINCT id) >= 2"""

ORPHAN_WAYBILLS = """
SELECT w.id, w.waybill_no, w.branch_id, w.issued_at FROM waybill w
WHERE NOT EXISTS (SELECT 1 FROM shipment s WHERE s.waybill_id = w.id)"""

WAYBILL_ISSUE_LAG = f"""
SELECT w.branch_id, {month('s.ts')} AS month, count(*) AS pairs,
       avg(epoch_us(w.issued_at) - epoch_us(s.ts)) / 3600e6 AS avg_lag_hours,
       max(epoch_us(w.issued_at) - epoch_us(s.ts)) / 3600e6 AS max_lag_hours,
       count(*) FILTER (WHERE w.issued_at < s.ts) AS issued_before
FROM shipment s JOIN waybill w ON w.id = s.waybill_id
WHERE s.ts IS NOT NULL AND w.issued_at IS NOT NULL GROUP BY 1, 2"""

CUSTOMER_LABEL_TRUNCATION = """
WITH p AS (
    SELECT id, substr(trade_name || ' ' || tax_id, 1, 100) AS customer_label,
           CAST(length(trade_name || ' ' || tax_id) AS INTEGER) AS full_length
    FROM party
),
x AS (
    SELECT p.*, coalesce(full_length > 100, false) AS truncated,
           (SELECT count(DISTINCT q.id) FROM p q WHERE q.customer_label = p.customer_label AND q.id <> p.id) AS shared_with
    FROM p
)
SELECT id, customer_label, full_length, truncated, shared_with FROM x WHERE truncated OR shared_with > 0"""

BRANCH_OPERATION_MATRIX = _OPERATIONS + """
SELECT r.branch_tax_id, r.operation, count(*) AS shipments
FROM resolved r JOIN shipment s ON s.id = r.id WHERE s.status IN ('01', '02')
GROUP BY r.branch_tax_id, r.operation"""

_TRIPS = f"trips AS (SELECT *, {trip_of('note')} AS trip_id FROM shipment)"

TRIP_LOAD_SUMMARY = f"""
WITH {_TRIPS}
SELECT trip_id, count(*) AS shipments, count(DISTINCT customer_id) AS customers,
       CAST(sum(amount_receivable) AS DECIMAL(25,2)) AS amount, min(ts) AS first_ts, max(ts) AS last_ts
FROM trips WHERE trip_id IS NOT NULL GROUP BY trip_id"""

SHARED_TRIPS_ACROSS_CUSTOMERS = f"""
WITH {_TRIPS}
SELECT trip_id, count(DISTINCT customer_id) AS customers, count(*) AS shipments,
       CAST(count(*) FILTER (WHERE customer_id IN (1001, 1002)) AS DOUBLE) / count(*) AS hot_share
FROM trips WHERE trip_id IS NOT NULL AND customer_id IS NOT NULL
GROUP BY trip_id HAVING count(DISTINCT customer_id) >= 2"""

TRACKER_CONFLICTING_TRIPS = f"""
WITH k AS (SELECT row_no, {tracker_key('trip_id')} AS trip_key, {plate_key('plate')} AS p FROM tracker_trip)
SELECT trip_key, count(*) AS rows, count(DISTINCT p) AS plates, arg_min(p, row_no) AS first_plate
FROM k WHERE trip_key IS NOT NULL
GROUP BY trip_key HAVING count(*) >= 2 AND count(DISTINCT p) >= 2"""

PLATE_MISMATCH_BY_TRUCK = _RECONCILED + f"""
SELECT {plate_key('plate')} AS plate_key,
       count(*) FILTER (WHERE check_code IN ('ok', 'mismatch')) AS checked,
       count(*) FILTER (WHERE check_code = 'mismatch') AS mismatches,
       count(DISTINCT CASE WHEN check_code = 'mismatch' THEN tracker_plate END) AS other_plates
FROM checked GROUP BY 1 HAVING count(*) FILTER (WHERE check_code = 'mismatch') > 0"""

BACKDATED_SHIPMENTS = """
SELECT id, ts, prior_max_ts, CAST(floor((epoch_us(prior_max_ts) - epoch_us(ts)) / 86400e6) AS INTEGER) AS days_back
FROM (SELECT id, ts, max(ts) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
      FROM shipment)
WHERE ts IS NOT NULL AND ts < prior_max_ts - INTERVAL 30 DAY"""

TRACKER_LATE_ROWS = """
SELECT row_no, trip_id, started_at, prior_max
FROM (SELECT row_no, trip_id, started_at,
             max(started_at) OVER (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM tracker_trip)
WHERE started_at IS NOT NULL AND started_at < prior_max - INTERVAL 7 DAY"""

LEG_SHARE_BY_BUSINESS_LINE = f"""
WITH shares AS (
    SELECT l.id AS leg_id, {month('s.ts')} AS month,
           sum({exact_share('c.amount', 'l.leg_total', 's.amount_receivable')}) AS share
    FROM road_leg l JOIN shipment s ON s.id = l.shipment_id
    JOIN charge c ON c.shipment_id = l.shipment_id AND c.component_id = 1
    WHERE s.status IN ('01', '02') AND s.ts IS NOT NULL
    GROUP BY 1, 2
),
lines AS (
    SELECT DISTINCT l.id AS leg_id, bt.name AS business_line
    FROM road_leg l JOIN shipment s ON s.id = l.shipment_id
    JOIN vehicle v ON v.plate = l.plate
    JOIN vehicle_assignment va ON va.vehicle_id = v.id AND va.valid_from <= CAST(s.ts AS DATE)
         AND (va.valid_to >= CAST(s.ts AS DATE) OR va.valid_to IS NULL)
    LEFT JOIN business_type bt ON bt.id = va.business_type_id
)
SELECT month, business_line, CAST(sum(share) AS DECIMAL(38,9)) AS freight_share, count(DISTINCT shares.leg_id) AS legs
FROM shares LEFT JOIN lines USING (leg_id)
GROUP BY month, business_line"""

INVOICE_COVERAGE_BY_CUSTOMER = f"""
WITH inv AS (
    SELECT i.receivable_id, max(ii.invoice_id) AS invoice_id
    FROM invoice_installment ii JOIN installment i ON i.id = ii.installment_id GROUP BY 1
),
g AS (
    SELECT s.customer_id, {month('s.ts')} AS month, count(*) AS shipments,
           CAST(sum(s.amount_receivable) AS DECIMAL(25,2)) AS amount,
           CAST(sum(CASE WHEN inv.invoice_id IS NOT NULL THEN s.amount_receivable END) AS DECIMAL(25,2)) AS invoiced_amount
    FROM shipment s LEFT JOIN inv ON inv.receivable_id = s.receivable_id
    WHERE s.status IN ('01', '02') AND s.ts IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, CASE WHEN amount <> 0 THEN CAST(coalesce(invoiced_amount, 0) AS DOUBLE) / CAST(amount AS DOUBLE) END AS invoiced_share
FROM g"""

RECEIVABLE_AGING = """
SELECT CASE WHEN due_date IS NULL THEN 'no_due_date'
            WHEN DATE '2025-12-31' - due_date < 0 THEN 'not_due'
            WHEN DATE '2025-12-31' - due_date <= 30 THEN '0-30'
            WHEN DATE '2025-12-31' - due_date <= 60 THEN '31-60'
            WHEN DATE '2025-12-31' - due_date <= 90 THEN '61-90'
            ELSE '91+' END AS bucket,
       count(*) AS installments, count(DISTINCT receivable_id) AS receivables,
       CAST(sum(amount) AS DECIMAL(25,2)) AS amount
FROM installment i
WHERE NOT EXISTS (SELECT 1 FROM invoice_installment ii WHERE ii.installment_id = i.id)
GROUP BY 1"""

PLATE_CHECK_BY_MONTH = _RECONCILED.replace(
    "SELECT s.id AS shipment_id, l.id AS leg_id, l.plate,", "SELECT s.id AS shipment_id, l.id AS leg_id, l.plate, s.ts,"
) + f"""
SELECT {month('ts')} AS month, check_code, count(*) AS legs FROM checked GROUP BY 1, 2"""

__all__ = [n for n in dir() if n.isupper() and not n.startswith("_")]

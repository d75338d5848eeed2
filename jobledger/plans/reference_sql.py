"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant runs over views named after the tables (``job_visits``,
``part_lines``, ``export_files``, ``roster``, ``rate_changes``) and returns
the same columns as the query of the same name; the tests compare the two.
The SQL is written independently of the Spark plans, with plain windows
where the plans split work for skew.
"""

from __future__ import annotations

# Missing-value tokens of the exports, as in the parsing rules.
_TOKENS = "'', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A', '<NA>'"
_DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$"
_ISO = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})(?::(\d{2}))?$"


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _stamp(c: str) -> str:
    s = _strip(c)

    def part(pat: str, i: int, default: str | None = None) -> str:
        v = f"TRY_CAST(regexp_extract({s}, '{pat}', {i}) AS INTEGER)"
        return v if default is None else f"coalesce({v}, {default})"

    def build(pat: str, y: int, m: int, d: int) -> str:
        sec = part(pat, 6, "0")
        return (f"CASE WHEN regexp_matches({s}, '{pat}') AND {sec} < 60 THEN "
                f"TRY(make_timestamp({part(pat, y)}, {part(pat, m)}, {part(pat, d)}, "
                f"{part(pat, 4, '0')}, {part(pat, 5, '0')}, {sec})) END")

    return f"coalesce({build(_DAY_FIRST, 3, 2, 1)}, {build(_ISO, 1, 2, 3)})"


def _money(c: str) -> str:
    return f"TRY_CAST(regexp_replace({c}, '[^0-9.\\-]', '', 'g') AS DOUBLE)"


def _norm(c: str) -> str:
    return f"upper({_strip(c)})"


def _r2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100 + 0.0)"


_IS_EXPORT = "lower(source_file) LIKE '%.csv'"

_PARSED = f"""
parsed AS (
  SELECT source_file, line_no,
         {_tok('job_number')} AS job_number, {_tok('job_type')} AS job_type,
         {_tok('status')} AS status, {_tok('engineer')} AS engineer,
         {_stamp(_tok('job_travel'))} AS job_travel, {_stamp(_tok('time_on_site'))} AS time_on_site,
         {_stamp(_tok('time_off_site'))} AS time_off_site, {_stamp(_tok('home_time'))} AS home_time,
         {_money(_tok('total_sell'))} AS total_sell, {_money(_tok('material_sell'))} AS material_sell,
         {_money(_tok('material_cost'))} AS material_cost, {_money(_tok('job_ref_1'))} AS job_ref_1
  FROM job_visits WHERE {_IS_EXPORT}
)"""

PARSE_VISIT_FIELDS_SQL = f"WITH {_PARSED} SELECT * FROM parsed"

_CLEAN = _PARSED + f""",
filtered AS (
  SELECT * REPLACE (coalesce(job_travel, time_on_site) AS job_travel) FROM parsed
  WHERE {_norm('status')} IS DISTINCT FROM 'CANCELLED'
),
dated AS (
  SELECT * FROM filtered
  WHERE greatest(job_travel, time_on_site, time_off_site, home_time) IS NULL
     OR CAST(greatest(job_travel, time_on_site, time_off_site, home_time) AS DATE) <= DATE '2025-12-31'
),
ppm AS (
  SELECT * REPLACE (CASE WHEN {_norm('job_type')} = 'PPM' AND (total_sell IS NULL OR total_sell = 0)
                         THEN job_ref_1 ELSE total_sell END AS total_sell) FROM dated
),
quoted AS (
  SELECT * REPLACE (CASE WHEN {_norm('job_type')} = 'QUOTED' AND starts_with({_norm('job_number')}, 'Q0')
                         THEN coalesce(total_sell, 0) - coalesce(material_sell, 0) ELSE total_sell END
                    AS total_sell) FROM ppm
),
clean AS (
  SELECT source_file, line_no, job_number, job_type,
         nullif({_strip('engineer')}, '') AS worker,
         job_travel, time_on_site, time_off_site, home_time, total_sell, material_sell, material_cost,
         coalesce(total_sell, 0) - coalesce(material_sell, 0) AS labour,
         coalesce(CAST(epoch(time_off_site) - epoch(time_on_site) AS BIGINT), 0) AS seconds
  FROM quoted
)"""

CLEAN_VISITS_SQL = f"""WITH {_CLEAN}
SELECT source_file, line_no, job_number, job_type, worker, job_travel, time_on_site, time_off_site,
       home_time, total_sell, material_sell, material_cost, labour FROM clean"""

VISIT_HOURS_SQL = f"WITH {_CLEAN} SELECT source_file, line_no, seconds, seconds / 3600.0 AS hours FROM clean"

_WORKER_ORDER = "PARTITION BY source_file, worker ORDER BY job_travel ASC NULLS LAST, line_no"

FILL_HOME_TIME_SQL = f"""WITH {_CLEAN},
nxt AS (SELECT *, lead(job_travel) OVER ({_WORKER_ORDER}) AS next_travel FROM clean),
f AS (
  SELECT *, (home_time IS NULL AND time_off_site IS NOT NULL AND worker IS NOT NULL
             AND coalesce(epoch(next_travel) - epoch(time_off_site) > 28800, false)) AS filled FROM nxt
)
SELECT source_file, line_no, worker,
       CASE WHEN filled THEN time_off_site ELSE home_time END AS home_time, filled FROM f"""

ASSIGN_SHIFTS_SQL = f"""WITH {_CLEAN},
prv AS (SELECT *, lag(time_off_site) OVER ({_WORKER_ORDER}) AS prev_off FROM clean),
m AS (
  SELECT *, coalesce(worker IS NOT NULL AND hour(job_travel) < 7 AND prev_off IS NOT NULL
                     AND epoch(job_travel) - epoch(prev_off) < 28800, false) AS moved_back FROM prv
)
SELECT source_file, line_no, worker,
       CASE WHEN moved_back THEN CAST(job_travel AS DATE) - 1 ELSE CAST(job_travel AS DATE) END AS work_date,
       moved_back FROM m"""

SORT_VISITS_SQL = f"""WITH {_CLEAN}
SELECT source_file, line_no,
       row_number() OVER (PARTITION BY source_file
                          ORDER BY worker ASC NULLS LAST, job_travel ASC NULLS LAST, line_no) AS position
FROM clean"""

ROUTE_EXPORTS_SQL = """
SELECT file_name,
       CASE WHEN lower(file_name) LIKE '%.csv' AND lower(file_name) LIKE '%required%' THEN 'parts'
            WHEN lower(file_name) LIKE '%.csv' THEN 'jobs' END AS kind
FROM export_files"""

RATE_INTERVALS_SQL = f"""
SELECT {_strip('worker')} AS worker, effective_date,
       lead(effective_date) OVER (PARTITION BY {_strip('worker')} ORDER BY effective_date) AS valid_to,
       weekday_rate, weekend_rate
FROM rate_changes"""

JOB_FAMILIES_SQL = f"""WITH {_CLEAN},
j AS (SELECT source_file, line_no, {_strip('job_number')} AS job FROM clean),
r AS (
  SELECT *, split_part(job, '/', 1) AS base_job,
         CASE WHEN strpos(job, '/') > 0 THEN {_strip("substr(job, strpos(job, '/') + 1)")} END AS rest
  FROM j
)
SELECT source_file, line_no, CASE WHEN job IS NOT NULL THEN base_job END AS base_job,
       CAST(CASE WHEN job IS NULL THEN NULL
                 WHEN rest IS NULL OR rest = '' THEN -1
                 WHEN regexp_matches(rest, '^[+-]?[0-9]+$') THEN coalesce(TRY_CAST(rest AS BIGINT), 9999)
                 ELSE 9999 END AS BIGINT) AS seq
FROM r"""

_PART_LINES = f"""
lines AS (
  SELECT source_file, line_no, {_tok('job_id')} AS job_id,
         {_stamp(_tok('visit_start_date'))} AS visit_start, {_stamp(_tok('visit_end_date'))} AS visit_end,
         {_strip(_tok('site'))} AS site, {_strip(_tok('part_number'))} AS part_number,
         {_strip(_tok('part_description'))} AS part_description, {_strip(_tok('engineer'))} AS engineer,
         {_r2(f"coalesce({_money(_tok('cost'))}, 0)")} AS part_cost,
         {_r2(f"coalesce({_money(_tok('sell'))}, 0)")} AS part_sell,
         TRY_CAST(trunc(TRY_CAST({_tok('quantity')} AS DOUBLE)) AS INTEGER) AS q
  FROM part_lines WHERE {_IS_EXPORT} AND lower(source_file) LIKE '%required%'
),
sized AS (SELECT *, greatest(coalesce(q, 1), 1) AS n FROM lines)"""

PARTS_REPORT_SQL = f"""WITH {_PART_LINES},
units AS (SELECT *, unnest(range(1, n + 1)) AS unit FROM sized)
SELECT source_file, line_no, CAST(unit AS INTEGER) AS unit,
       row_number() OVER (PARTITION BY source_file ORDER BY visit_start ASC NULLS LAST, line_no, unit) AS position,
       job_id, visit_start, visit_end, site, part_number, part_description, engineer, part_cost, part_sell
FROM units"""

EXPAND_PART_QUANTITY_SQL = f"""WITH {_PART_LINES}
SELECT source_file, count(*) AS lines, sum(n) AS units,
       count(*) FILTER (WHERE q IS NULL OR q < 1) AS defaulted, max(n) AS max_units
FROM sized GROUP BY source_file"""

_OFFICE = f"coalesce({_norm('job_type')} = 'OFFICE VISIT', false)"

_COSTED = _CLEAN + f""",
ordered AS (
  SELECT *, lead(job_travel) OVER ({_WORKER_ORDER}) AS next_travel,
            lag(time_off_site) OVER ({_WORKER_ORDER}) AS prev_off
  FROM clean
),
seqd AS (
  SELECT * EXCLUDE (next_travel, prev_off, home_time, moved),
         CASE WHEN home_time IS NULL AND time_off_site IS NOT NULL AND worker IS NOT NULL
                   AND coalesce(epoch(next_travel) - epoch(time_off_site) > 28800, false)
              THEN time_off_site ELSE home_time END AS home_time,
         CASE WHEN moved THEN CAST(job_travel AS DATE) - 1 ELSE CAST(job_travel AS DATE) END AS work_date
  FROM (SELECT *, coalesce(worker IS NOT NULL AND hour(job_travel) < 7 AND prev_off IS NOT NULL
                           AND epoch(job_travel) - epoch(prev_off) < 28800, false) AS moved FROM ordered)
),
ros AS (
  SELECT {_strip('worker')} AS rworker, weekday_rate, weekend_rate, promoted_on,
         coalesce(cost_assistant, false) AS cost_assistant, coalesce(role_assistant, false) AS role_assistant,
         coalesce(subcontractor, false) AS subcontractor, coalesce(role_subcontractor, false) AS role_subcontractor,
         coalesce(ten_hour, false) AS ten_hour, coalesce(on_site_pay, false) AS on_site_pay,
         coalesce(special_overhead, false) AS special_overhead, coalesce(zero_overhead, false) AS zero_overhead,
         coalesce(management, false) AS management, coalesce(night, false) AS night
  FROM roster
),
staffed AS (
  SELECT s.*, r.rworker IS NOT NULL AS in_roster, r.weekday_rate, r.weekend_rate, r.promoted_on,
         coalesce(r.cost_assistant, false) AS cost_assistant, coalesce(r.role_assistant, false) AS role_assistant,
         coalesce(r.subcontractor, false) AS subcontractor,
         coalesce(r.role_subcontractor, false) AS role_subcontractor,
         coalesce(r.ten_hour, false) AS ten_hour, coalesce(r.on_site_pay, false) AS on_site_pay,
         coalesce(r.special_overhead, false) AS special_overhead,
         coalesce(r.zero_overhead, false) AS zero_overhead, coalesce(r.management, false) AS management,
         coalesce(r.night, false) AS night,
         coalesce(s.work_date, CAST(s.job_travel AS DATE)) AS day
  FROM seqd s LEFT JOIN ros r ON s.worker = r.rworker
),
assisted AS (
  SELECT *, cost_assistant AND NOT coalesce(day >= promoted_on, false) AS is_assistant,
         CASE WHEN promoted_on IS NOT NULL AND day IS NOT NULL
                   THEN CASE WHEN day >= promoted_on THEN 'Engineer' ELSE 'Assistant' END
              WHEN management THEN 'Office' WHEN role_subcontractor THEN 'Sub Contractors'
              WHEN role_assistant THEN 'Assistant'
              WHEN in_roster AND weekday_rate IS NOT NULL THEN 'Engineer' ELSE 'Unknown' END AS role,
         CASE WHEN night THEN 'Night' ELSE 'Day' END AS shift_type,
         {_strip('job_number')} AS _job
  FROM staffed
),
fam AS (
  SELECT *, CASE WHEN _job IS NOT NULL THEN split_part(_job, '/', 1) END AS base_job,
         CASE WHEN _job IS NULL THEN NULL
              WHEN strpos(_job, '/') = 0 OR {_strip("substr(_job, strpos(_job, '/') + 1)")} = '' THEN -1
              WHEN regexp_matches({_strip("substr(_job, strpos(_job, '/') + 1)")}, '^[+-]?[0-9]+$')
                   THEN coalesce(TRY_CAST({_strip("substr(_job, strpos(_job, '/') + 1)")} AS BIGINT), 9999)
              ELSE 9999 END AS seq
  FROM assisted
),
jw AS (
  SELECT *, sum(seconds) OVER (PARTITION BY source_file, job_number) AS jsec,
            sum(seconds) OVER (PARTITION BY source_file, job_number, worker) AS wsec,
            bool_or(NOT is_assistant) OVER (PARTITION BY source_file, job_number)
              AND job_number IS NOT NULL AS any_eng
  FROM fam
),
raw AS (
  SELECT *, CAST(CASE WHEN job_number IS NULL THEN 0.0
              WHEN jsec > 0 AND worker IS NULL THEN NULL
              ELSE (CASE WHEN jsec > 0 THEN wsec / jsec ELSE 0.0 END)
                   * (CASE WHEN wsec > 0 THEN seconds / wsec ELSE 0.0 END) END AS DOUBLE) AS raw_share
  FROM jw
),
zer AS (
  SELECT *, CASE WHEN any_eng AND is_assistant THEN 0.0 ELSE raw_share END AS zeroed FROM raw
),
shares AS (
  SELECT * EXCLUDE (zeroed),
         CASE WHEN any_eng AND sum(zeroed) OVER (PARTITION BY source_file, job_number) > 0
              THEN zeroed / sum(zeroed) OVER (PARTITION BY source_file, job_number) ELSE zeroed END AS share
  FROM zer
),
recall AS (
  SELECT *, CASE WHEN {_norm('job_type')} = 'RECALL' AND NOT is_assistant AND base_job IS NOT NULL THEN
           last_value(CASE WHEN NOT is_assistant AND worker IS NOT NULL AND worker <> '' THEN worker END IGNORE NULLS)
             OVER (PARTITION BY source_file, base_job
                   ORDER BY seq, worker ASC NULLS LAST, job_travel ASC NULLS LAST, line_no
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) END AS engineer_recall
  FROM shares
),
alloc AS (
  SELECT * REPLACE ({_r2('coalesce(material_cost, 0) * share')} AS material_cost,
                    {_r2('coalesce(material_sell, 0) * share')} AS material_sell,
                    {_r2('coalesce(labour, 0) * share')} AS labour,
                    {_r2('coalesce(total_sell, 0) * share')} AS total_sell)
  FROM recall
),
sh AS (
  SELECT source_file, worker, work_date, count(*) AS visits, sum(material_cost) AS material_cost,
         sum(material_sell) AS material_sell, sum(labour) AS labour, sum(seconds) AS seconds,
         sum(seconds) / 3600.0 AS hours, min(job_travel) AS shift_start, max(home_time) AS shift_end,
         min(time_on_site) AS first_on, max(time_off_site) AS last_off, bool_and({_OFFICE}) AS office_only,
         any_value(in_roster) AS in_roster, any_value(weekday_rate) AS weekday_rate,
         any_value(weekend_rate) AS weekend_rate, any_value(promoted_on) AS promoted_on,
         any_value(cost_assistant) AS cost_assistant, any_value(subcontractor) AS subcontractor,
         any_value(ten_hour) AS ten_hour, any_value(on_site_pay) AS on_site_pay,
         any_value(special_overhead) AS special_overhead, any_value(zero_overhead) AS zero_overhead,
         any_value(management) AS management, any_value(night) AS night
  FROM alloc GROUP BY source_file, worker, work_date
),
dur AS (
  SELECT *, material_sell - material_cost AS parts_profit, CAST(shift_start AS DATE) AS start_date,
         greatest(coalesce(epoch(shift_end) - epoch(shift_start), 0), 0) / 3600.0 AS total,
         greatest(coalesce(epoch(last_off) - epoch(shift_start), 0), 0) / 3600.0 AS pre_home,
         greatest(coalesce(epoch(shift_end) - epoch(last_off), 0), 0) / 3600.0 AS home_travel,
         {_r2('coalesce(epoch(last_off) - epoch(first_on), 0) / 3600.0')} AS first_to_last_hours
  FROM sh
),
pm AS (
  SELECT *, {_r2('total')} AS shift_hours,
         strftime(start_date + CAST((8 - isodow(start_date)) % 7 + 2 AS INTEGER), '%Y-%m') AS pay_month,
         coalesce(isodow(start_date) IN (6, 7), false) AS is_weekend
  FROM dur
),
iv AS (
  SELECT {_strip('worker')} AS iworker, effective_date,
         lead(effective_date) OVER (PARTITION BY {_strip('worker')} ORDER BY effective_date) AS valid_to,
         weekday_rate AS iwd, weekend_rate AS iwe
  FROM rate_changes
),
rated AS (
  SELECT p.*, iv.effective_date AS rate_effective,
         CASE WHEN iv.iworker IS NOT NULL THEN 'change' WHEN p.in_roster THEN 'roster' ELSE 'none' END AS source,
         CAST(coalesce(CASE WHEN p.is_weekend THEN (CASE WHEN iv.iworker IS NOT NULL THEN iv.iwe ELSE p.weekend_rate END) END,
                  CASE WHEN iv.iworker IS NOT NULL THEN iv.iwd ELSE p.weekday_rate END, 0) AS DOUBLE) AS rate
  FROM pm p LEFT JOIN iv ON p.worker = iv.iworker AND iv.effective_date <= p.start_date
                         AND (iv.valid_to IS NULL OR p.start_date < iv.valid_to)
),
hrs AS (
  SELECT *, CASE WHEN subcontractor THEN 'subcontractor' WHEN on_site_pay THEN 'on_site'
                 WHEN is_weekend THEN 'weekend' ELSE 'weekday' END AS scheme
  FROM rated
),
ph AS (
  SELECT *,
    CAST(CASE WHEN scheme = 'weekday' THEN (CASE WHEN total > 0 THEN (CASE WHEN ten_hour THEN 10.0 ELSE 9.0 END) ELSE 0.0 END)
         WHEN scheme = 'on_site' THEN greatest(coalesce(hours, 0), 7.0) ELSE 0.0 END AS DOUBLE) AS basic_hours,
    CAST(CASE WHEN scheme = 'weekday' THEN (CASE WHEN total > 9 THEN greatest(pre_home - 9, 0.0) ELSE 0.0 END)
         WHEN scheme = 'weekend' THEN greatest(coalesce(hours, 0), 5.0) ELSE 0.0 END AS DOUBLE) AS overtime_hours,
    CAST(CASE WHEN scheme = 'weekday' AND total > 9 THEN least(total - 9, home_travel) ELSE 0.0 END AS DOUBLE) AS drive_hours,
    CASE WHEN scheme = 'weekday' THEN 1.5 ELSE 1.0 END AS factor,
    (CASE WHEN coalesce(seconds, 0) > 0 THEN 90.0 ELSE 0.0 END)
      + ceil(greatest(coalesce(seconds, 0) - 3600, 0) / 900.0) * 15.0 AS sub_pay
  FROM hrs
),
wg0 AS (
  SELECT *, {_r2('basic_hours * rate')} AS bw,
            {_r2('overtime_hours * rate * factor + drive_hours * rate')} AS ow FROM ph
),
wg1 AS (SELECT *, {_r2('bw + ow')} AS tp FROM wg0),
wg AS (
  SELECT *,
    CASE WHEN management OR special_overhead THEN 0.0 WHEN subcontractor THEN sub_pay ELSE bw END AS basic_wage,
    CASE WHEN management OR special_overhead THEN 0.0 WHEN subcontractor THEN 0.0 ELSE ow END AS overtime_wage,
    CASE WHEN management OR special_overhead THEN 0.0 WHEN subcontractor THEN sub_pay ELSE tp END AS total_pay,
    CASE WHEN management OR special_overhead THEN 0.0 WHEN subcontractor THEN sub_pay
         ELSE {_r2('(bw * 0.03 + tp) * 1.1435')} END AS employer_cost
  FROM wg1
),
oh AS (
  SELECT *,
    CASE WHEN (cost_assistant AND NOT coalesce(work_date >= promoted_on, false)) OR zero_overhead OR management
         THEN 0.0 WHEN special_overhead THEN 600.0 ELSE 471.03 END AS overhead_full,
    CASE WHEN (cost_assistant AND NOT coalesce(start_date >= promoted_on, false)) OR zero_overhead OR management
              OR office_only OR coalesce(hours, 0) <= 0 THEN 0.0
         WHEN special_overhead THEN {_r2('600.0 / hours')} ELSE {_r2('471.03 / hours')} END AS per_hour
  FROM wg
),
pr0 AS (
  SELECT *, CASE WHEN office_only THEN 0.0 ELSE overhead_full END AS overhead FROM oh
),
pr1 AS (SELECT *, {_r2('coalesce(employer_cost, 0) + coalesce(overhead, 0)')} AS total_cost FROM pr0),
pr2 AS (SELECT *, {_r2('coalesce(labour, 0) - total_cost')} AS labour_profit,
                  {_r2(f"coalesce(labour, 0) - {_r2('coalesce(employer_cost, 0) + overhead_full')}")} AS lp FROM pr1),
pr AS (
  SELECT *, {_r2('labour_profit + coalesce(parts_profit, 0)')} AS total_profit,
         CASE WHEN labour IS NULL OR labour = 0 THEN 0.0 ELSE {_r2('lp / labour * 100.0')} END AS labour_margin,
         CASE WHEN coalesce(labour, 0) + coalesce(material_sell, 0) = 0 THEN 0.0
              ELSE {_r2('(lp + coalesce(parts_profit, 0)) / (coalesce(labour, 0) + coalesce(material_sell, 0)) * 100.0')}
         END AS combined_margin
  FROM pr2
),
shifts AS (
  SELECT *, CAST(CASE WHEN on_site_pay OR management OR office_only THEN 0
                      WHEN combined_margin <= 0 THEN -20 WHEN combined_margin < 25 THEN 0
                      WHEN combined_margin < 35 THEN 20 WHEN combined_margin < 50 THEN 50 ELSE 100 END AS INTEGER)
         AS bonus
  FROM pr
),
costed AS (
  SELECT a.*, s.total_cost AS s_total_cost, s.seconds AS s_seconds,
         row_number() OVER (PARTITION BY a.source_file, a.worker, a.work_date
                            ORDER BY a.job_travel DESC NULLS FIRST, a.line_no DESC) = 1 AS is_summary
  FROM alloc a JOIN shifts s ON a.source_file = s.source_file AND a.worker IS NOT DISTINCT FROM s.worker
                            AND a.work_date IS NOT DISTINCT FROM s.work_date
),
rc AS (
  SELECT *, CASE WHEN s_seconds / 3600.0 > 0 THEN {_r2('s_total_cost * (seconds / 3600.0) / (s_seconds / 3600.0)')}
                 ELSE 0.0 END AS row_cost
  FROM costed
)"""

_SHIFT_KEY = "source_file, worker, work_date"

ASSISTANT_STATUS_SQL = f"WITH {_COSTED} SELECT source_file, line_no, worker, day, in_roster, is_assistant FROM fam"
ASSIGN_ROLE_SQL = f"WITH {_COSTED} SELECT source_file, line_no, worker, role FROM fam"
SHIFT_TYPE_SQL = f"WITH {_COSTED} SELECT source_file, line_no, shift_type FROM fam"
VISIT_SHARES_SQL = f"WITH {_COSTED} SELECT source_file, line_no, job_number, raw_share, share FROM shares"
ALLOCATE_JOB_VALUE_SQL = (f"WITH {_COSTED} SELECT source_file, line_no, material_cost, material_sell, labour, "
                          "total_sell FROM alloc")
ATTRIBUTE_RECALLS_SQL = f"WITH {_COSTED} SELECT source_file, line_no, base_job, engineer_recall FROM recall"
SHIFT_TOTALS_SQL = (f"WITH {_COSTED} SELECT {_SHIFT_KEY}, visits, material_cost, material_sell, labour, hours, "
                    "shift_start, shift_end, first_on, last_off, parts_profit, start_date FROM dur")
SHIFT_DURATIONS_SQL = (f"WITH {_COSTED} SELECT {_SHIFT_KEY}, total, pre_home, home_travel, shift_hours, "
                       "first_to_last_hours FROM pm")
SHIFT_PAY_MONTH_SQL = f"WITH {_COSTED} SELECT {_SHIFT_KEY}, start_date, pay_month FROM pm"
SHIFT_RATE_SQL = f"WITH {_COSTED} SELECT {_SHIFT_KEY}, start_date, is_weekend, source, rate FROM rated"
SHIFT_PAY_HOURS_SQL = (f"WITH {_COSTED} SELECT {_SHIFT_KEY}, scheme, basic_hours, overtime_hours, drive_hours, "
                       "factor FROM ph")
SUBCONTRACTOR_PAY_SQL = f"WITH {_COSTED} SELECT {_SHIFT_KEY}, seconds, sub_pay AS pay FROM ph WHERE subcontractor"
SHIFT_WAGES_SQL = f"WITH {_COSTED} SELECT {_SHIFT_KEY}, basic_wage, overtime_wage, total_pay, employer_cost FROM wg"
OVERHEAD_PER_HOUR_SQL = f"WITH {_COSTED} SELECT {_SHIFT_KEY}, per_hour FROM shifts"
SHIFT_OVERHEAD_SQL = f"WITH {_COSTED} SELECT {_SHIFT_KEY}, overhead FROM shifts"
SHIFT_PROFIT_SQL = f"WITH {_COSTED} SELECT {_SHIFT_KEY}, total_cost, labour_profit, total_profit FROM shifts"
SHIFT_MARGINS_SQL = f"WITH {_COSTED} SELECT {_SHIFT_KEY}, labour_margin, combined_margin FROM shifts"
SHIFT_BONUS_SQL = f"WITH {_COSTED} SELECT {_SHIFT_KEY}, combined_margin, bonus FROM shifts"
OFFICE_ONLY_SHIFTS_SQL = f"WITH {_COSTED} SELECT {_SHIFT_KEY}, visits, hours FROM sh WHERE office_only"
MARK_SHIFT_SUMMARY_SQL = f"WITH {_COSTED} SELECT {_SHIFT_KEY}, line_no FROM costed WHERE is_summary"
ROW_COST_SQL = f"WITH {_COSTED} SELECT source_file, line_no, row_cost FROM rc"
VISIT_PROFIT_SQL = f"""WITH {_COSTED},
vp AS (SELECT source_file, line_no, {_r2('coalesce(labour, 0) - row_cost')} AS labour_profit,
              {_r2('coalesce(material_sell, 0) - coalesce(material_cost, 0)')} AS parts_profit FROM rc)
SELECT *, {_r2('labour_profit + parts_profit')} AS profit FROM vp"""
WORKER_MONTH_SHIFTS_SQL = f"""WITH {_COSTED}
SELECT worker, pay_month, count(*) AS shifts, sum(hours) AS hours, sum(visits) AS visits
FROM pm WHERE worker IS NOT NULL AND pay_month IS NOT NULL GROUP BY worker, pay_month"""
MONTHLY_PAYROLL_SQL = f"""WITH {_COSTED}
SELECT worker, pay_month, count(*) AS shifts, sum(basic_wage) AS basic_wage, sum(overtime_wage) AS overtime_wage,
       sum(total_pay) AS total_pay, sum(employer_cost) AS employer_cost, CAST(sum(bonus) AS DOUBLE) AS bonus
FROM shifts WHERE worker IS NOT NULL AND pay_month IS NOT NULL GROUP BY worker, pay_month"""
DAILY_HEADCOUNT_SQL = f"""WITH {_COSTED}
SELECT work_date, count(DISTINCT worker) AS workers, count(DISTINCT (source_file, worker)) AS shifts,
       count(*) AS visits, sum(seconds) / 3600.0 AS hours
FROM seqd WHERE worker IS NOT NULL AND work_date IS NOT NULL GROUP BY work_date"""
SHARE_RECONCILIATION_SQL = f"""WITH {_COSTED},
j AS (
  SELECT r.source_file, r.job_number, count(*) AS visits, sum(r.seconds) / 3600.0 AS hours,
         max(coalesce(c.total_sell, 0)) AS job_value, sum(r.total_sell) AS allocated
  FROM alloc r JOIN clean c ON r.source_file = c.source_file AND r.line_no = c.line_no
  WHERE r.job_number IS NOT NULL GROUP BY r.source_file, r.job_number
)
SELECT *, {_r2('job_value - allocated')} AS gap FROM j"""

_PM = "strftime({d} + CAST((8 - isodow({d})) % 7 + 2 AS INTEGER), '%Y-%m')"


def _pay_month(d: str) -> str:
    return _PM.format(d=d)


_CUSTOMER = f"nullif({_strip(_tok('customer_name'))}, '')"
_SITE = f"nullif(upper({_strip(_tok('site_name'))}), '')"
# Export text columns joined back to a derived visit row by its key.
_RAW_JOIN = "JOIN job_visits j ON j.source_file = {t}.source_file AND j.line_no = {t}.line_no"
_COSTED_VISITS = _COSTED + f""",
vp AS (
  SELECT *, {_r2('coalesce(labour, 0) - row_cost')} AS v_labour_profit,
         {_r2('coalesce(material_sell, 0) - coalesce(material_cost, 0)')} AS v_parts_profit FROM rc
),
cv AS (SELECT *, {_r2('v_labour_profit + v_parts_profit')} AS v_profit FROM vp)"""

FAMILY_RECALLS_SQL = f"""WITH {_COSTED}
SELECT base_job, count(*) AS visits, count(DISTINCT {_strip('job_number')}) AS jobs,
       count(*) FILTER (WHERE {_norm('job_type')} = 'RECALL') AS recall_visits,
       count(engineer_recall) AS attributed, count(DISTINCT worker) AS workers,
       min(job_travel) AS first_travel, max(job_travel) AS last_travel
FROM recall WHERE base_job IS NOT NULL GROUP BY base_job"""

ENGINEER_RECALL_RATE_SQL = f"""WITH {_COSTED},
m AS (SELECT *, {_pay_month('work_date')} AS pay_month FROM recall),
own AS (SELECT worker, pay_month, count(*) AS own_visits FROM m
        WHERE NOT is_assistant AND worker IS NOT NULL AND pay_month IS NOT NULL GROUP BY ALL),
rec AS (SELECT engineer_recall AS worker, pay_month, count(*) AS recalls FROM m
        WHERE engineer_recall IS NOT NULL AND pay_month IS NOT NULL GROUP BY ALL)
SELECT worker, pay_month, coalesce(own_visits, 0) AS own_visits, coalesce(recalls, 0) AS recalls,
       CASE WHEN coalesce(own_visits, 0) > 0 THEN coalesce(recalls, 0) / own_visits END AS rate
FROM own FULL JOIN rec USING (worker, pay_month)"""

JOB_TYPE_MIX_SQL = f"""WITH {_COSTED}
SELECT {_pay_month('work_date')} AS pay_month, {_norm('job_type')} AS job_type, count(*) AS visits,
       sum(seconds) / 3600.0 AS hours, sum(total_sell) AS total_sell
FROM alloc WHERE work_date IS NOT NULL GROUP BY ALL"""

UNKNOWN_WORKERS_SQL = f"""WITH {_CLEAN}
SELECT worker, count(*) AS visits, count(DISTINCT source_file) AS files, min(job_travel) AS first_travel,
       max(job_travel) AS last_travel
FROM clean WHERE worker IS NOT NULL AND worker NOT IN (SELECT {_strip('worker')} FROM roster)
GROUP BY worker"""

FIRST_TIME_FIX_RATE_SQL = f"""WITH {_COSTED},
r AS (SELECT DISTINCT base_job FROM fam WHERE {_norm('job_type')} = 'RECALL'),
f AS (SELECT DISTINCT {_CUSTOMER.replace('customer_name', 'j.customer_name')} AS customer, base_job,
             base_job IN (SELECT base_job FROM r WHERE base_job IS NOT NULL) AS recalled
      FROM fam {_RAW_JOIN.format(t='fam')} WHERE base_job IS NOT NULL)
SELECT customer, count(*) AS families, count(*) FILTER (WHERE recalled) AS recalled,
       count(*) FILTER (WHERE recalled) / count(*) AS rate
FROM f GROUP BY customer"""

CUSTOMER_PROFITABILITY_SQL = f"""WITH {_COSTED_VISITS}
SELECT {_CUSTOMER.replace('customer_name', 'j.customer_name')} AS customer,
       {_pay_month('work_date')} AS pay_month, count(*) AS visits,
       count(DISTINCT (cv.source_file, cv.job_number)) FILTER (WHERE cv.job_number IS NOT NULL) AS jobs,
       sum(cv.total_sell) AS total_sell, sum(labour) AS labour, sum(row_cost) AS row_cost, sum(v_profit) AS profit
FROM cv {_RAW_JOIN.format(t='cv')} WHERE work_date IS NOT NULL GROUP BY 1, 2"""

JOB_PROFITABILITY_SQL = f"""WITH {_COSTED_VISITS}
SELECT {_strip('job_number')} AS job, count(DISTINCT source_file) AS files, count(*) AS visits,
       sum(seconds) / 3600.0 AS hours, sum(total_sell) AS total_sell, sum(labour) AS labour,
       sum(material_cost) AS material_cost, sum(material_sell) AS material_sell, sum(row_cost) AS row_cost,
       sum(v_profit) AS profit
FROM cv WHERE job_number IS NOT NULL GROUP BY ALL"""

BLANK_NON_SUMMARY_SQL = f"""WITH {_COSTED},
j AS (SELECT c.source_file, c.line_no, c.is_summary, s.shift_hours, s.total_pay, s.employer_cost,
             s.total_cost, s.bonus
      FROM costed c JOIN shifts s ON c.source_file = s.source_file AND c.worker IS NOT DISTINCT FROM s.worker
                                 AND c.work_date IS NOT DISTINCT FROM s.work_date)
SELECT source_file, line_no, is_summary,
       CASE WHEN is_summary THEN shift_hours END AS shift_hours, CASE WHEN is_summary THEN total_pay END AS total_pay,
       CASE WHEN is_summary THEN employer_cost END AS employer_cost,
       CASE WHEN is_summary THEN total_cost END AS total_cost, CASE WHEN is_summary THEN bonus END AS bonus
FROM j"""

ROW_COST_RECONCILIATION_SQL = f"""WITH {_COSTED},
g AS (SELECT source_file, worker, work_date, count(*) AS visits, any_value(s_total_cost) AS total_cost,
             sum(row_cost) AS allocated, any_value(s_seconds) AS s
      FROM rc GROUP BY source_file, worker, work_date)
SELECT source_file, worker, work_date, visits, total_cost, allocated, {_r2('total_cost - allocated')} AS gap,
       CASE WHEN s > 0 THEN abs({_r2('total_cost - allocated')}) <= visits * 0.005 + 1e-9
            ELSE {_r2('total_cost - allocated')} = total_cost END AS within
FROM g"""

WORKER_UTILISATION_SQL = f"""WITH {_COSTED}
SELECT worker, pay_month, count(*) AS shifts, sum(hours) AS on_site_hours, sum(total) AS shift_hours,
       CASE WHEN sum(total) <> 0 THEN sum(hours) / sum(total) END AS utilisation
FROM pm WHERE worker IS NOT NULL AND pay_month IS NOT NULL GROUP BY ALL"""

TRAVEL_TIME_STATS_SQL = f"""WITH {_COSTED},
t AS (SELECT worker, pay_month,
             CASE WHEN epoch(first_on) - epoch(shift_start) >= 0 THEN (epoch(first_on) - epoch(shift_start)) / 60.0 END AS f,
             CASE WHEN epoch(shift_end) - epoch(last_off) >= 0 THEN (epoch(shift_end) - epoch(last_off)) / 60.0 END AS h
      FROM pm WHERE worker IS NOT NULL AND pay_month IS NOT NULL)
SELECT worker, pay_month, count(*) AS shifts, avg(f) AS avg_to_first, avg(h) AS avg_to_home,
       count(f) AS counted_first, count(h) AS counted_home
FROM t GROUP BY ALL"""

OVERTIME_BY_PAY_WEEK_SQL = f"""WITH {_COSTED}
SELECT worker, start_date + CAST((8 - isodow(start_date)) % 7 AS INTEGER) AS week_end, count(*) AS shifts,
       sum(CASE WHEN scheme = 'weekday' THEN overtime_hours ELSE 0 END) AS weekday_overtime,
       sum(CASE WHEN scheme = 'weekend' THEN overtime_hours ELSE 0 END) AS weekend_hours,
       sum(drive_hours) AS drive_hours
FROM ph WHERE worker IS NOT NULL AND start_date IS NOT NULL GROUP BY ALL"""

OPEN_SHIFTS_SQL = f"""WITH {_COSTED}
SELECT source_file, worker, work_date, visits, hours, shift_start, last_off
FROM ph WHERE scheme = 'weekday' AND hours > 0 AND shift_end IS NULL"""

NIGHT_WORK_SUMMARY_SQL = f"""WITH {_COSTED}
SELECT pay_month, CASE WHEN night THEN 'Night' ELSE 'Day' END AS shift_type, count(*) AS shifts,
       count(DISTINCT worker) AS workers, sum(hours) AS hours, sum(total_pay) AS total_pay
FROM shifts WHERE pay_month IS NOT NULL GROUP BY ALL"""

BONUS_BAND_COUNTS_SQL = f"""WITH {_COSTED}
SELECT pay_month, bonus, count(*) AS shifts, count(DISTINCT worker) AS workers,
       CAST(bonus * count(*) AS BIGINT) AS amount
FROM shifts WHERE pay_month IS NOT NULL GROUP BY pay_month, bonus"""

PAYROLL_BY_ROLE_MONTH_SQL = f"""WITH {_COSTED},
j AS (SELECT c.role, s.pay_month, s.worker, s.total_pay, s.employer_cost
      FROM costed c JOIN shifts s ON c.source_file = s.source_file AND c.worker IS NOT DISTINCT FROM s.worker
                                 AND c.work_date IS NOT DISTINCT FROM s.work_date
      WHERE c.is_summary)
SELECT role, pay_month, count(*) AS shifts, count(DISTINCT worker) AS workers, sum(total_pay) AS total_pay,
       sum(employer_cost) AS employer_cost
FROM j WHERE pay_month IS NOT NULL GROUP BY ALL"""

RATE_CHANGE_SHIFTS_SQL = f"""WITH {_COSTED},
used AS (SELECT worker, rate_effective AS effective_date, count(*) AS shifts, sum(total_pay) AS total_pay,
                sum(employer_cost) AS employer_cost
         FROM shifts WHERE source = 'change' GROUP BY ALL)
SELECT iv.iworker AS worker, iv.effective_date, coalesce(u.shifts, 0) AS shifts,
       coalesce(u.total_pay, 0) AS total_pay, coalesce(u.employer_cost, 0) AS employer_cost
FROM iv LEFT JOIN used u ON iv.iworker = u.worker AND iv.effective_date = u.effective_date"""

TOP_ENGINEERS_BY_PROFIT_SQL = f"""WITH {_COSTED},
p AS (SELECT pay_month, worker, count(*) AS shifts, sum(total_profit) AS profit FROM shifts
      WHERE worker IS NOT NULL AND pay_month IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY pay_month ORDER BY profit DESC, worker) AS INTEGER) AS rank FROM p)
SELECT pay_month, rank, worker, shifts, profit FROM r WHERE rank <= 10"""

TOP_SITES_PER_CUSTOMER_SQL = f"""WITH {_CLEAN},
b AS (SELECT c.*, {_CUSTOMER.replace('customer_name', 'j.customer_name')} AS customer,
             {_SITE.replace('site_name', 'j.site_name')} AS site
      FROM clean c {_RAW_JOIN.format(t='c')}),
s AS (SELECT customer, site, count(*) AS visits, count(DISTINCT {_strip('job_number')}) AS jobs FROM b
      WHERE customer IS NOT NULL AND site IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY customer ORDER BY visits DESC, site) AS rank FROM s)
SELECT customer, rank, site, visits, jobs FROM r WHERE rank <= 5"""

JOBS_WITHOUT_REVENUE_SQL = f"""WITH {_COSTED},
j AS (
  SELECT r.source_file, r.job_number, max(coalesce(c.total_sell, 0)) AS job_value, count(*) AS visits,
         count(*) FILTER (WHERE r.is_assistant) AS assistant_visits, sum(r.seconds) AS secs,
         bool_or(NOT r.is_assistant) AS any_eng,
         sum(CASE WHEN r.is_assistant THEN 0.0 ELSE r.raw_share END) AS zsum,
         bool_and(coalesce(r.share, 0) = 0) AS all_zero
  FROM shares r JOIN clean c ON r.source_file = c.source_file AND r.line_no = c.line_no
  WHERE r.job_number IS NOT NULL GROUP BY r.source_file, r.job_number
)
SELECT source_file, job_number, job_value, visits, assistant_visits,
       CASE WHEN secs <= 0 THEN 'no_hours' WHEN any_eng AND coalesce(zsum, 0) = 0 THEN 'engineer_no_hours'
            ELSE 'other' END AS reason
FROM j WHERE job_value <> 0 AND all_zero"""

RECALL_LAG_DAYS_SQL = f"""WITH {_COSTED}
SELECT r.source_file, r.line_no, r.base_job, r.engineer_recall, max(c.job_travel) AS prior_travel,
       CAST(CAST(r.job_travel AS DATE) - CAST(max(c.job_travel) AS DATE) AS INTEGER) AS lag_days
FROM recall r LEFT JOIN recall c ON c.source_file = r.source_file AND c.base_job = r.base_job
     AND c.worker = r.engineer_recall AND c.job_travel <= r.job_travel
WHERE r.engineer_recall IS NOT NULL AND r.job_travel IS NOT NULL
GROUP BY r.source_file, r.line_no, r.base_job, r.engineer_recall, r.job_travel"""

PARTS_BY_JOB_SQL = f"""WITH {_PART_LINES},
units AS (SELECT *, unnest(range(1, n + 1)) AS unit FROM sized),
j AS (SELECT nullif({_strip('job_id')}, '') AS job, * FROM units)
SELECT job, count(*) AS units, sum(part_cost) AS cost, sum(part_sell) AS sell, sum(part_sell) - sum(part_cost) AS profit,
       count(DISTINCT (source_file, line_no)) AS lines, count(DISTINCT source_file) AS files
FROM j WHERE job IS NOT NULL GROUP BY job"""

ENGINEER_PARTS_MONTH_SQL = f"""WITH {_PART_LINES},
units AS (SELECT *, unnest(range(1, n + 1)) AS unit FROM sized)
SELECT nullif(engineer, '') AS engineer, {_pay_month('CAST(visit_start AS DATE)')} AS pay_month, count(*) AS units,
       sum(part_cost) AS cost, sum(part_sell) AS sell, count(DISTINCT nullif({_strip('job_id')}, '')) AS jobs
FROM units WHERE visit_start IS NOT NULL GROUP BY ALL"""

DROP_BLANK_PART_JOBS_SQL = f"""WITH {_PART_LINES},
units AS (SELECT *, unnest(range(1, n + 1)) AS unit FROM sized)
SELECT source_file, line_no, CAST(unit AS INTEGER) AS unit, {_strip('job_id')} AS job_id, part_number, part_cost,
       part_sell
FROM units WHERE length({_strip('job_id')}) > 0"""

_JOBS_EXPORT = "lower(source_file) LIKE '%.csv' AND lower(source_file) NOT LIKE '%required%'"

EXPORT_VALIDATION_SQL = f"""
WITH l AS (
  SELECT source_file, {_tok('engineer')} AS eng, {_tok('job_travel')} AS jt, {_tok('time_on_site')} AS tos,
         {_tok('time_off_site')} AS tof, {_tok('home_time')} AS ht, {_tok('total_sell')} AS tsell,
         {_tok('status')} AS st
  FROM job_visits WHERE {_JOBS_EXPORT}
),
p AS (SELECT *, {_stamp('jt')} AS pjt, {_stamp('tos')} AS ptos, {_stamp('tof')} AS ptof, {_stamp('ht')} AS pht FROM l),
c AS (
  SELECT source_file, count(*) AS rows,
         count(*) FILTER (WHERE nullif({_strip('eng')}, '') IS NULL) AS no_worker,
         count(*) FILTER (WHERE jt IS NOT NULL AND pjt IS NULL) AS bad_travel,
         count(*) FILTER (WHERE tos IS NOT NULL AND ptos IS NULL) AS bad_on_site,
         count(*) FILTER (WHERE tof IS NOT NULL AND ptof IS NULL) AS bad_off_site,
         count(*) FILTER (WHERE tsell IS NOT NULL AND {_money('tsell')} IS NULL) AS bad_sell,
         count(*) FILTER (WHERE coalesce(ptof < ptos, false)) AS negative_hours,
         count(*) FILTER (WHERE {_norm('st')} = 'CANCELLED') AS cancelled,
         count(*) FILTER (WHERE CAST(greatest(pjt, ptos, ptof, pht) AS DATE) > DATE '2025-12-31') AS future
  FROM p GROUP BY source_file
),
g AS (SELECT * EXCLUDE (line_no), count(*) AS copies FROM job_visits WHERE {_JOBS_EXPORT} GROUP BY ALL),
r AS (SELECT source_file, sum(copies - 1) AS repeated FROM g GROUP BY source_file)
SELECT c.*, coalesce(r.repeated, 0) AS repeated FROM c LEFT JOIN r USING (source_file)"""

_STAMPS = r"""
files AS (
  SELECT file_name, regexp_matches(file_name, '^(.*)(\d{8})(.*)$') AS has,
         regexp_extract(file_name, '^(.*)(\d{8})(.*)$', 2) AS d8,
         regexp_replace(file_name, '^(.*)(\d{8})(.*)$', '\1\3') AS series
  FROM export_files
),
st AS (
  SELECT file_name,
         CASE WHEN has THEN TRY(make_date(CAST(substr(d8, 1, 4) AS INTEGER), CAST(substr(d8, 5, 2) AS INTEGER),
                                          CAST(substr(d8, 7, 2) AS INTEGER))) END AS stamp_date,
         CASE WHEN has THEN series END AS series
  FROM files
),
prev AS (
  SELECT series, stamp_date, lag(stamp_date) OVER (PARTITION BY series ORDER BY stamp_date) AS prev_stamp
  FROM (SELECT DISTINCT series, stamp_date FROM st WHERE stamp_date IS NOT NULL)
),
fs AS (SELECT st.file_name, st.stamp_date, prev.prev_stamp FROM st LEFT JOIN prev USING (series, stamp_date))"""

LATE_EXPORT_ROWS_SQL = f"""WITH {_CLEAN}, {_STAMPS}
SELECT c.source_file, any_value(fs.stamp_date) AS stamp_date, any_value(fs.prev_stamp) AS prev_stamp,
       count(*) AS visits, count(*) FILTER (WHERE CAST(c.job_travel AS DATE) <= fs.prev_stamp) AS late,
       min(c.job_travel) AS oldest_travel
FROM clean c LEFT JOIN fs ON c.source_file = fs.file_name
WHERE lower(c.source_file) NOT LIKE '%required%' GROUP BY c.source_file"""

EXPORT_FILE_STATS_SQL = f"""
WITH j AS (
  SELECT source_file, count(*) AS rows, count(DISTINCT nullif({_strip(_tok('engineer'))}, '')) AS workers,
         count(DISTINCT {_tok('job_number')}) AS jobs, min({_stamp(_tok('job_travel'))}) AS first_ts,
         max({_stamp(_tok('job_travel'))}) AS last_ts, 'jobs' AS k
  FROM job_visits WHERE {_JOBS_EXPORT} GROUP BY source_file
),
p AS (
  SELECT source_file, count(*) AS rows, count(DISTINCT nullif({_strip(_tok('engineer'))}, '')) AS workers,
         count(DISTINCT nullif({_strip(_tok('job_id'))}, '')) AS jobs,
         min({_stamp(_tok('visit_start_date'))}) AS first_ts, max({_stamp(_tok('visit_start_date'))}) AS last_ts,
         'parts' AS k
  FROM part_lines WHERE {_IS_EXPORT} AND lower(source_file) LIKE '%required%' GROUP BY source_file
),
s AS (SELECT * FROM j UNION ALL SELECT * FROM p),
f AS (
  SELECT file_name, modified_at, size_bytes,
         CASE WHEN lower(file_name) LIKE '%.csv' AND lower(file_name) LIKE '%required%' THEN 'parts'
              WHEN lower(file_name) LIKE '%.csv' THEN 'jobs' END AS kind
  FROM export_files
)
SELECT f.file_name, f.kind, f.modified_at, f.size_bytes, coalesce(s.rows, 0) AS rows,
       coalesce(s.workers, 0) AS workers, coalesce(s.jobs, 0) AS jobs, s.first_ts, s.last_ts
FROM f LEFT JOIN s ON f.file_name = s.source_file AND f.kind = s.k"""

ROSTER_VALIDATION_SQL = f"""
WITH r AS (SELECT {_strip('worker')} AS worker, weekday_rate, coalesce(management, false) AS management FROM roster),
rc AS (SELECT {_strip('worker')} AS worker, effective_date FROM rate_changes)
SELECT 'duplicate_worker' AS "check", worker, CAST(NULL AS DATE) AS effective_date, count(*) AS rows
FROM r GROUP BY worker HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_rate_change', worker, effective_date, count(*) FROM rc GROUP BY worker, effective_date
HAVING count(*) > 1
UNION ALL
SELECT 'unknown_rate_worker', worker, effective_date, count(*) FROM rc
WHERE worker NOT IN (SELECT worker FROM r) GROUP BY worker, effective_date
UNION ALL
SELECT 'no_rate', worker, CAST(NULL AS DATE), count(*) FROM r WHERE weekday_rate IS NULL AND NOT management
GROUP BY worker"""

PARTS_BY_PART_NUMBER_SQL = f"""WITH {_PART_LINES},
units AS (SELECT *, unnest(range(1, n + 1)) AS unit FROM sized WHERE length(part_number) > 0),
d AS (
  SELECT part_number, part_description, row_number() OVER (PARTITION BY part_number
                                                           ORDER BY count(*) DESC, part_description) AS k
  FROM units WHERE part_description IS NOT NULL GROUP BY part_number, part_description
)
SELECT u.part_number, any_value(d.part_description) AS description, count(*) AS units,
       count(DISTINCT nullif({_strip('u.job_id')}, '')) AS jobs, sum(u.part_cost) AS cost, sum(u.part_sell) AS sell,
       CASE WHEN sum(u.part_sell) <> 0 THEN (sum(u.part_sell) - sum(u.part_cost)) / sum(u.part_sell) * 100.0 END
         AS margin_pct
FROM units u LEFT JOIN d ON u.part_number = d.part_number AND d.k = 1
GROUP BY u.part_number"""

PARTS_VS_MATERIALS_SQL = f"""WITH {_CLEAN}, {_PART_LINES},
units AS (SELECT *, unnest(range(1, n + 1)) AS unit FROM sized),
p AS (SELECT nullif({_strip('job_id')}, '') AS job, sum(part_cost) AS pc, sum(part_sell) AS ps FROM units
      GROUP BY 1 HAVING job IS NOT NULL),
j AS (SELECT {_strip('job_number')} AS job, max(material_cost) AS export_cost, max(material_sell) AS export_sell
      FROM clean WHERE job_number IS NOT NULL GROUP BY 1)
SELECT coalesce(j.job, p.job) AS job,
       CASE WHEN j.job IS NOT NULL AND p.job IS NOT NULL THEN 'both' WHEN j.job IS NOT NULL THEN 'jobs_only'
            ELSE 'parts_only' END AS side,
       j.export_cost, j.export_sell, coalesce(p.pc, 0) AS parts_cost, coalesce(p.ps, 0) AS parts_sell,
       CASE WHEN j.job IS NOT NULL THEN coalesce(j.export_sell, 0) - coalesce(p.ps, 0) END AS gap_sell
FROM j FULL JOIN p ON j.job = p.job"""

_LATEST = "(modified_at, source_file, line_no)"

MERGE_VISIT_EXPORTS_SQL = f"""WITH {_CLEAN},
v AS (
  SELECT c.* REPLACE ({_strip('c.job_number')} AS job_number), f.modified_at
  FROM clean c LEFT JOIN export_files f ON f.file_name = c.source_file
  WHERE {_strip('c.job_number')} IS NOT NULL AND c.worker IS NOT NULL AND c.job_travel IS NOT NULL
)
SELECT job_number, worker, job_travel,
       arg_max(source_file, {_LATEST}) AS source_file, arg_max(line_no, {_LATEST}) AS line_no,
       arg_max(time_on_site, {_LATEST}) AS time_on_site, arg_max(time_off_site, {_LATEST}) AS time_off_site,
       arg_max(home_time, {_LATEST}) AS home_time, arg_max(total_sell, {_LATEST}) AS total_sell,
       arg_max(material_sell, {_LATEST}) AS material_sell, arg_max(material_cost, {_LATEST}) AS material_cost,
       arg_max(labour, {_LATEST}) AS labour, count(*) AS versions
FROM v GROUP BY ALL"""

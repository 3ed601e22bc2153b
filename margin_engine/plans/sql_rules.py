"""The cleaning rules written as DuckDB SQL expressions.

The query SQL beside each job is an independent statement of what the job
returns, runnable in DuckDB over the same raw tables; tests compare the
Spark result with it. These helpers render the shared rules (trimming,
numerals, month labels, item keys, categories) into such SQL.
"""

from __future__ import annotations

MONTHS = "['ene','feb','mar','abr','may','jun','jul','ago','sep','oct','nov','dic']"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def plain_number(x: str) -> str:
    s = strip(x)
    return f"(CASE WHEN regexp_matches({s}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') THEN TRY_CAST({s} AS DECIMAL(38,6)) END)"


def lenient(x: str, comma: bool = True) -> str:
    src = f"replace({x}, ',', '.')" if comma else x
    return f"coalesce({plain_number(src)}, CAST(0 AS DECIMAL(38,6)))"


def item_key(x: str) -> str:
    s = f"regexp_replace({strip(x)}, '\\.0$', '')"
    return (
        f"(CASE WHEN length({s}) < 6 THEN (CASE WHEN {s} LIKE '-%' OR {s} LIKE '+%' "
        f"THEN substr({s}, 1, 1) || lpad(substr({s}, 2), 5, '0') ELSE lpad({s}, 6, '0') END) ELSE {s} END)"
    )


def is_total(x: str) -> str:
    return f"coalesce({plain_number(x)} = 0, false)"


def _norm(x: str) -> str:
    return f"lower({strip(x)})"


def period(x: str) -> str:
    s = _norm(x)
    named = f"list_position({MONTHS}, substr({s}, 1, 3))"
    return (
        f"(CASE WHEN regexp_matches({s}, '^[0-9]{{4}}-(0[1-9]|1[0-2])$') "
        f"AND CAST(substr({s}, 1, 4) AS INT) >= 1 THEN make_date(CAST(substr({s}, 1, 4) AS INT), CAST(substr({s}, 6, 2) AS INT), 1) "
        f"WHEN regexp_matches({s}, '^(0[1-9]|1[0-2])-[0-9]{{4}}$') "
        f"AND CAST(substr({s}, 4, 4) AS INT) >= 1 THEN make_date(CAST(substr({s}, 4, 4) AS INT), CAST(substr({s}, 1, 2) AS INT), 1) "
        f"WHEN {named} > 0 AND regexp_matches({s}, '-[0-9]{{4}}$') AND CAST(right({s}, 4) AS INT) >= 1 "
        f"THEN make_date(CAST(right({s}, 4) AS INT), {named}, 1) "
        f"WHEN {named} > 0 AND regexp_matches({s}, '-[0-9]{{2}}$') "
        f"THEN make_date(2000 + CAST(right({s}, 2) AS INT), {named}, 1) END)"
    )


def month_num(x: str) -> str:
    s = _norm(x)
    named = f"list_position({MONTHS}, substr({s}, 1, 3))"
    return (
        f"(CASE WHEN {named} > 0 THEN {named} "
        f"WHEN regexp_matches({s}, '^[0-9]{{4}}-(0[1-9]|1[0-2])$') THEN CAST(substr({s}, 6, 2) AS INT) "
        f"WHEN regexp_matches({s}, '^(0[1-9]|1[0-2])-[0-9]{{4}}$') THEN CAST(substr({s}, 1, 2) AS INT) END)"
    )


def category(x: str) -> str:
    u = f"upper({x})"
    return (
        f"(CASE WHEN coalesce(contains({u}, 'FOSFODESENGRASE') OR contains({u}, 'CHEMISA'), false) THEN 'QUIM' "
        f"WHEN coalesce(contains({u}, 'ROD HOLDER') OR contains({u}, 'DEFLECTOR') OR contains({u}, 'EQUIPO DE PINTURA'), false) "
        f"THEN 'EQUIPOS' ELSE 'PNTR' END)"
    )


def supplier_code(x: str) -> str:
    d = f"regexp_extract({x}, '^\\(([0-9]+)\\)', 1)"
    return f"(CASE WHEN {d} <> '' THEN TRY_CAST({d} AS BIGINT) END)"


def conformed_activity() -> str:
    """SELECT over activity_rows giving the conformed activity columns."""
    return (
        f"SELECT {period('mes')} AS period, CAST(month({period('mes')}) AS INT) AS mes, {item_key('articulo')} AS articulo, "
        f"descripcion, cod_cliente, cliente, m2, ingresos, cv_mod FROM activity_rows WHERE NOT {is_total('articulo')}"
    )


def conformed_pools() -> str:
    return (
        f"SELECT period, CAST(month(period) AS INT) AS mes, CAST(sum(total_pintura) AS DECIMAL(28,2)) AS cv_pintura_mes, "
        f"CAST(sum(total_quimicos) AS DECIMAL(28,2)) AS cv_quimicos_mes "
        f"FROM (SELECT {period('mes')} AS period, total_pintura, total_quimicos FROM cost_pools) WHERE period IS NOT NULL GROUP BY period"
    )


def margin_rows(pools_sql: str | None = None) -> str:
    """SELECT giving the item margin from the conformed activity and a pools table."""
    pools_sql = pools_sql or conformed_pools()
    return f"""
WITH a AS ({conformed_activity()}), r AS (SELECT * FROM a WHERE period IS NOT NULL),
pm AS (SELECT period, sum(m2) AS M, max(cv_mod) AS L FROM r GROUP BY period),
pc AS (SELECT period, cod_cliente, sum(m2) AS C FROM r WHERE cod_cliente IS NOT NULL GROUP BY period, cod_cliente),
pools AS ({pools_sql}),
j AS (
  SELECT r.*, pm.M, pm.L, pc.C, pools.cv_pintura_mes AS P, pools.cv_quimicos_mes AS Q,
         CASE WHEN pm.M > 0 THEN CAST(r.m2 AS DOUBLE) / CAST(pm.M AS DOUBLE) END AS s,
         CASE WHEN pc.C > 0 THEN CAST(r.m2 AS DOUBLE) / CAST(pc.C AS DOUBLE) END AS t
  FROM r JOIN pm USING (period) JOIN pc USING (period, cod_cliente) LEFT JOIN pools USING (period)
),
k AS (
  SELECT cliente, cod_cliente, period, mes, articulo, descripcion, m2,
         CAST(ingresos AS DOUBLE) * t AS ingresos, CAST(P AS DOUBLE) * s AS cv_pintura,
         CAST(Q AS DOUBLE) * s AS cv_quimicos, CAST(L AS DOUBLE) * s AS cv_mod
  FROM j
)
SELECT *, ingresos - cv_pintura - cv_quimicos - cv_mod AS cmg,
       CASE WHEN m2 > 0 THEN (ingresos - cv_pintura - cv_quimicos - cv_mod) / CAST(m2 AS DOUBLE) END AS cmg_por_m2
FROM k"""


def ledger_rows(keep_document: bool = False) -> str:
    doc = "cpte, " if keep_document else ""
    return (
        f"SELECT DISTINCT {doc}fecha, contacto, concepto, neto, CAST(month(fecha) AS INT) AS mes FROM purchase_entries "
        f"WHERE starts_with(cpte, 'FC') AND NOT starts_with(cpte, 'PA') "
        f"AND NOT coalesce({supplier_code('contacto')} = 30002, false) "
        f"AND NOT (fecha IS NULL AND contacto IS NULL AND concepto IS NULL AND neto IS NULL)"
    )


def spend_lines() -> str:
    return (
        f"SELECT strftime(fecha, '%Y-%m') AS MES, {lenient('cant')} AS cant, {lenient('total')} AS total, "
        f"{category('descripcion')} AS category FROM supplier_doc_lines "
        f"WHERE starts_with(cpte, 'FC-') OR starts_with(cpte, 'CC-')"
    )


def integer_text(x: str) -> str:
    return f"coalesce(CAST(CAST(trunc({plain_number(x)}) AS BIGINT) AS VARCHAR), '0')"


def code_text(x: str) -> str:
    return f"regexp_replace({x}, '\\.0$', '')"


def code_long(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '^[+-]?[0-9]+$') THEN TRY_CAST({x} AS BIGINT) END)"


def blank_null(x: str) -> str:
    return f"(CASE WHEN {strip(x)} <> '' THEN {x} END)"


def num0(x: str) -> str:
    return f"coalesce({plain_number(x)}, 0)"


WORKBOOK_CTES = f"""
f AS (SELECT DISTINCT file, regexp_extract(file, '([^/]*)$', 1) AS base_name FROM workbook_cells),
files AS (
  SELECT file, base_name,
         CASE WHEN regexp_extract(base_name, '([0-9]{{2}}-[0-9]{{4}})', 1) <> ''
              THEN regexp_extract(base_name, '([0-9]{{2}}-[0-9]{{4}})', 1) ELSE 'Desconocido' END AS mes
  FROM f WHERE regexp_full_match(base_name, '(?s)ER_.*-.*_SUPERFICIE\\.XLS.*')),
hdr AS (
  SELECT file, CAST(coalesce(min(row) FILTER (WHERE contains(upper(value), 'MALBEC')), 0) AS INT) AS header_row
  FROM workbook_cells WHERE sheet = 'ESTADO_DE_RESULTADO' GROUP BY file),
flags AS (
  SELECT file, bool_or(sheet IS NULL) AS unreadable,
         coalesce(max(CASE WHEN sheet IS NULL AND kind = 'error' THEN value END), max(CASE WHEN sheet IS NULL THEN value END)) AS message,
         coalesce(bool_or(sheet = 'SUP_PINTADA'), false) AS has_s,
         coalesce(bool_or(sheet = 'ESTADO_DE_RESULTADO'), false) AS has_t
  FROM workbook_cells GROUP BY file),
sh AS (
  SELECT file, {strip('value')} AS name, min(col) AS col FROM workbook_cells
  WHERE sheet = 'SUP_PINTADA' AND row = 0
    AND {strip('value')} IN ('ARTICULO', 'DESCRIPCIÓN', 'CLIENTE', 'NOMBRE', 'TOTAL SUP.')
  GROUP BY 1, 2),
th AS (
  SELECT c.file, {strip('c.value')} AS name, min(c.col) AS col FROM workbook_cells c JOIN hdr USING (file)
  WHERE c.sheet = 'ESTADO_DE_RESULTADO' AND c.row = hdr.header_row AND {strip('c.value')} IN ('CLIENTE', 'MALBEC', 'NETO')
  GROUP BY 1, 2),
reasons AS (
  SELECT files.*, message,
         CASE WHEN unreadable THEN 'unreadable' WHEN NOT (has_s AND has_t) THEN 'missing_sheet'
              WHEN (SELECT count(*) FROM sh WHERE sh.file = files.file) < 5
                OR (SELECT count(*) FROM th WHERE th.file = files.file) < 3 THEN 'missing_column' END AS reason
  FROM files JOIN flags USING (file)),
ok AS (SELECT file, base_name, mes FROM reasons WHERE reason IS NULL),
all_srows AS (
  SELECT c.file, c.row,
         max(CASE WHEN sh.name = 'ARTICULO' THEN c.value END) AS articulo,
         max(CASE WHEN sh.name = 'DESCRIPCIÓN' THEN c.value END) AS descripcion,
         max(CASE WHEN sh.name = 'CLIENTE' THEN c.value END) AS cliente,
         max(CASE WHEN sh.name = 'NOMBRE' THEN c.value END) AS nombre,
         max(CASE WHEN sh.name = 'TOTAL SUP.' THEN c.value END) AS total_sup
  FROM workbook_cells c LEFT JOIN sh ON sh.file = c.file AND sh.col = c.col
  WHERE c.sheet = 'SUP_PINTADA' AND c.row > 0 AND (SELECT count(*) FROM sh WHERE sh.file = c.file) = 5
  GROUP BY c.file, c.row),
srows AS (SELECT all_srows.* FROM all_srows JOIN ok USING (file)),
trows AS (
  SELECT c.file, c.row,
         max(CASE WHEN th.name = 'CLIENTE' AND c.row > hdr.header_row THEN c.value END) AS cliente,
         max(CASE WHEN th.name = 'MALBEC' AND c.row > hdr.header_row THEN c.value END) AS malbec,
         max(CASE WHEN th.name = 'NETO' AND c.row > hdr.header_row THEN c.value END) AS neto
  FROM workbook_cells c JOIN ok USING (file) JOIN hdr USING (file) LEFT JOIN th ON th.file = c.file AND th.col = c.col
  WHERE c.sheet = 'ESTADO_DE_RESULTADO' GROUP BY c.file, c.row),
rev AS (
  SELECT file, {code_text('cliente')} AS code,
         CAST(round_even(sum({num0('malbec')} + {num0('neto')}), 2) AS DECIMAL(28,2)) AS revenue
  FROM trows WHERE cliente IS NOT NULL AND {strip('cliente')} <> '' GROUP BY 1, 2),
modrow AS (
  SELECT c.file, min(c.row) AS r, count(*) AS n FROM workbook_cells c JOIN ok USING (file)
  WHERE c.sheet = 'ESTADO_DE_RESULTADO' AND c.col = 0 AND upper({strip('c.value')}) = 'MOD' GROUP BY c.file),
lab AS (
  SELECT ok.file, CAST(round_even(coalesce(sum({num0('c.value')}), 0), 2) AS DECIMAL(28,2)) AS labour,
         coalesce(max(m.n), 0) AS mod_rows
  FROM ok LEFT JOIN modrow m USING (file)
  LEFT JOIN workbook_cells c ON c.file = m.file AND c.row = m.r AND c.sheet = 'ESTADO_DE_RESULTADO' AND c.col IN (2, 3)
  GROUP BY ok.file)"""

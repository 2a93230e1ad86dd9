"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each constant is one statement over the input tables registered as views
under their own names (transacoes, engajamento, fato_vendas, ceps_cache,
feriados_cache). They restate the cleaning rules independently of the
Spark code, so the tests can compare a job's rows with them.
"""

from __future__ import annotations

from ledgerline.functions.standardize import DATE_LAYOUTS, DECIMAL_TEXT
from ledgerline.schemas import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_BLANK = r"[\pZ\s]"
_DECIMAL = DECIMAL_TEXT.strip("^$")


def _untoken(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _digits(c: str) -> str:
    return f"regexp_replace(coalesce({c}, ''), '[^0-9]', '', 'g')"


def _cpf(c: str) -> str:
    d = _digits(c)
    return (
        f"CASE WHEN length({d}) IN (10, 11) THEN regexp_replace(lpad({d}, 11, '0'), "
        r"'^([0-9]{3})([0-9]{3})([0-9]{3})([0-9]{2})$', '\1.\2.\3-\4') END"
    )


def _mask(c: str) -> str:
    d = _digits(c)
    return f"CASE WHEN length({d}) = 11 THEN '***.' || substr({d}, 4, 3) || '.' || substr({d}, 7, 3) || '-**' END"


def _cep(c: str) -> str:
    d = _digits(c)
    return f"CASE WHEN {d} <> '' THEN right('00000000' || {d}, 8) END"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_BLANK}+|{_BLANK}+$', '', 'g')"


def _date(c: str) -> str:
    t = f"regexp_replace({_trim(c)}, '[ T][0-9]{{1,2}}:[0-9]{{2}}.*$', '')"
    tries = []
    for pattern, (y, m, d) in DATE_LAYOUTS:
        iso = (
            f"regexp_extract({t}, '{pattern}', {y}) || '-' || lpad(regexp_extract({t}, '{pattern}', {m}), 2, '0')"
            f" || '-' || lpad(regexp_extract({t}, '{pattern}', {d}), 2, '0')"
        )
        tries.append(f"CASE WHEN regexp_matches({t}, '{pattern}') THEN CAST(try_strptime({iso}, '%Y-%m-%d') AS DATE) END")
    return "coalesce(" + ", ".join(tries) + ")"


def _number(t: str, precision: int) -> str:
    return (
        f"CASE WHEN regexp_full_match({t}, '{_DECIMAL}') "
        f"THEN CAST(round(TRY_CAST({t} AS DECIMAL(38,18)), 2) AS DECIMAL({precision},2)) END"
    )


def _amount(c: str) -> str:
    t = f"regexp_replace({c}, 'R\\$|{_BLANK}', '', 'g')"
    t = f"(CASE WHEN contains({t}, ',') THEN replace(replace({t}, '.', ''), ',', '.') ELSE {t} END)"
    return _number(t, 12)


def _metric(c: str, precision: int) -> str:
    return _number(_trim(c), precision)


# Sales lines standardized, with the unusable flag and the clean-sales rows.
_SALES_CTES = f"""
lines AS (
  SELECT arquivo, linha,
         {_untoken('id_transacao')} AS id_transacao,
         {_untoken('cpf_aluno')} AS cpf_aluno,
         {_untoken('nome_aluno')} AS nome_aluno,
         {_untoken('data_transacao')} AS data_raw,
         {_untoken('valor_brl')} AS valor_raw,
         {_untoken('plano_adquirido')} AS curso,
         {_untoken('cep_cobranca')} AS cep_raw
  FROM transacoes),
std AS (
  SELECT arquivo, linha, id_transacao, cpf_aluno, {_cpf('cpf_aluno')} AS cpf_padronizado, nome_aluno,
         {_date('data_raw')} AS data_transacao, {_amount('valor_raw')} AS valor, curso,
         {_cep('cep_raw')} AS cep_cobranca
  FROM lines),
flagged AS (
  SELECT *, (id_transacao IS NULL OR cpf_padronizado IS NULL OR data_transacao IS NULL OR cep_cobranca IS NULL) AS invalida
  FROM std),
clean AS (
  SELECT arquivo, linha, id_transacao, cpf_aluno, cpf_padronizado, nome_aluno, data_transacao,
         strftime(data_transacao, '%Y-%m') AS mes_referencia, valor, curso, cep_cobranca
  FROM flagged
  WHERE arquivo NOT IN (SELECT arquivo FROM flagged WHERE invalida))"""

# Engagement members as text, standardized rows with keys, newest per key.
_ENGAGEMENT_CTES = f"""
fields AS (
  SELECT arquivo, seq, (json_valid(registro) AND json_type(registro) = 'OBJECT') AS valido,
         json_extract_string(registro, '$.cpf_aluno') AS cpf_aluno,
         json_extract_string(registro, '$.mes_referencia') AS mes_referencia,
         json_extract_string(registro, '$.horas_assistidas') AS horas_assistidas,
         json_extract_string(registro, '$.percentual_conclusao') AS percentual_conclusao
  FROM engajamento),
eng_rows AS (
  SELECT seq, {_cpf('cpf_aluno')} AS cpf_padronizado, substr(mes_referencia, 1, 7) AS mes_referencia,
         {_metric('horas_assistidas', 10)} AS horas_assistidas,
         {_metric('percentual_conclusao', 5)} AS percentual_conclusao
  FROM fields WHERE valido),
eng_keyed AS (
  SELECT * FROM eng_rows WHERE cpf_padronizado IS NOT NULL AND mes_referencia IS NOT NULL),
eng AS (
  SELECT cpf_padronizado, mes_referencia, horas_assistidas, percentual_conclusao, seq
  FROM (SELECT *, row_number() OVER (PARTITION BY cpf_padronizado, mes_referencia ORDER BY seq DESC) AS rn
        FROM eng_keyed)
  WHERE rn = 1)"""

FACT_ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS total FROM fato_vendas"

REPEATED_FACT_IDS_SQL = """
SELECT id_transacao, CAST(count(*) AS BIGINT) AS quantidade
FROM fato_vendas WHERE id_transacao IS NOT NULL
GROUP BY id_transacao HAVING count(*) > 1"""

UNMASKED_FACT_CPFS_SQL = r"""
SELECT cpf_aluno FROM fato_vendas
WHERE cpf_aluno IS NOT NULL AND NOT regexp_full_match(cpf_aluno, '\*{3}\.[0-9]{3}\.[0-9]{3}-\*{2}')"""

UNMASKED_FACT_CPF_COUNT_SQL = rf"""
SELECT CAST(count(*) AS BIGINT) AS invalidos, count(*) = 0 AS ok FROM ({UNMASKED_FACT_CPFS_SQL})"""

FACT_ID_UNIQUENESS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(DISTINCT id_transacao) AS BIGINT) AS distintos,
       count(*) = count(DISTINCT id_transacao) AS ok
FROM fato_vendas"""

SALES_DIGITS_SQL = f"""
SELECT arquivo, linha, {_digits(_untoken('cpf_aluno'))} AS cpf_digitos, {_digits(_untoken('cep_cobranca'))} AS cep_digitos
FROM transacoes"""

STANDARD_CPF_SQL = f"SELECT arquivo, linha, {_cpf(_untoken('cpf_aluno'))} AS cpf_padronizado FROM transacoes"

MASKED_CPF_SQL = f"SELECT arquivo, linha, {_mask(_untoken('cpf_aluno'))} AS cpf_mascarado FROM transacoes"

STANDARD_POSTAL_CODE_SQL = f"SELECT arquivo, linha, {_cep(_untoken('cep_cobranca'))} AS cep_cobranca FROM transacoes"

STANDARD_SALE_DATE_SQL = f"SELECT arquivo, linha, {_date(_untoken('data_transacao'))} AS data_transacao FROM transacoes"

STANDARD_AMOUNT_SQL = f"SELECT arquivo, linha, {_amount(_untoken('valor_brl'))} AS valor FROM transacoes"

CLEAN_SALES_SQL = f"WITH {_SALES_CTES}\nSELECT * FROM clean"

REJECTED_FILES_SQL = f"""WITH {_SALES_CTES}
SELECT arquivo, CAST(count(*) AS BIGINT) AS linhas_invalidas,
       CAST(count(*) FILTER (WHERE id_transacao IS NULL) AS BIGINT) AS sem_id,
       CAST(count(*) FILTER (WHERE cpf_padronizado IS NULL) AS BIGINT) AS sem_cpf,
       CAST(count(*) FILTER (WHERE data_transacao IS NULL) AS BIGINT) AS sem_data,
       CAST(count(*) FILTER (WHERE cep_cobranca IS NULL) AS BIGINT) AS sem_cep
FROM flagged WHERE invalida GROUP BY arquivo"""

FILE_REPEATED_IDS_SQL = f"""
SELECT arquivo, id_transacao, CAST(count(*) AS BIGINT) AS linhas
FROM (SELECT arquivo, {_untoken('id_transacao')} AS id_transacao FROM transacoes)
WHERE id_transacao IS NOT NULL GROUP BY arquivo, id_transacao HAVING count(*) > 1"""

SALE_POSTAL_CODES_SQL = f"WITH {_SALES_CTES}\nSELECT DISTINCT cep_cobranca AS cep FROM clean"

SALE_YEARS_SQL = f"WITH {_SALES_CTES}\nSELECT DISTINCT CAST(year(data_transacao) AS INTEGER) AS ano FROM clean"

MISSING_LOOKUP_KEYS_SQL = f"""WITH {_SALES_CTES}
SELECT DISTINCT 'cep' AS tipo, cep_cobranca AS chave FROM clean
WHERE cep_cobranca NOT IN (SELECT cep FROM ceps_cache)
UNION ALL
SELECT DISTINCT 'ano' AS tipo, CAST(year(data_transacao) AS VARCHAR) AS chave FROM clean
WHERE year(data_transacao) NOT IN (SELECT ano FROM feriados_cache)"""

NEWEST_ENGAGEMENT_SQL = f"WITH {_ENGAGEMENT_CTES}\nSELECT * FROM eng"

SALES_WITH_ENGAGEMENT_SQL = f"""WITH {_SALES_CTES}, {_ENGAGEMENT_CTES}
SELECT c.arquivo, c.linha, c.id_transacao, {_mask('c.cpf_padronizado')} AS cpf_aluno, c.data_transacao,
       c.mes_referencia, c.valor, c.curso, c.cep_cobranca, e.horas_assistidas, e.percentual_conclusao
FROM clean c LEFT JOIN eng e
  ON c.cpf_padronizado = e.cpf_padronizado AND c.mes_referencia = e.mes_referencia"""

ENGAGEMENT_COVERAGE_SQL = f"""WITH {_SALES_CTES}, {_ENGAGEMENT_CTES}
SELECT c.mes_referencia, CAST(count(*) AS BIGINT) AS vendas,
       CAST(count(e.seq) AS BIGINT) AS com_engajamento,
       CAST(coalesce(sum(e.horas_assistidas), 0) AS DECIMAL(22,2)) AS horas_total
FROM clean c LEFT JOIN eng e
  ON c.cpf_padronizado = e.cpf_padronizado AND c.mes_referencia = e.mes_referencia
GROUP BY c.mes_referencia"""

LATE_SALES_SQL = f"""WITH {_SALES_CTES}
SELECT arquivo, linha, id_transacao, data_transacao,
       CAST(CAST(strptime(regexp_extract(arquivo, '_([0-9]{{8}})_', 1), '%Y%m%d') AS DATE) - data_transacao AS INTEGER) AS dias_atraso
FROM clean
WHERE CAST(strptime(regexp_extract(arquivo, '_([0-9]{{8}})_', 1), '%Y%m%d') AS DATE) - data_transacao >= 2"""

# Query name -> reference statement.
# The last line of each sale, in file order.
_LATEST_CTES = f"""{_SALES_CTES}, {_ENGAGEMENT_CTES},
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id_transacao ORDER BY arquivo DESC, linha DESC) AS rn FROM clean)
  WHERE rn = 1),
months AS (
  SELECT * FROM eng WHERE regexp_full_match(mes_referencia, '[0-9]{{4}}-(0[1-9]|1[0-2])'))"""

COHORT_RETENTION_SQL = f"""WITH {_LATEST_CTES},
students AS (SELECT cpf_padronizado, min(mes_referencia) AS coorte FROM latest GROUP BY 1)
SELECT coorte, CAST(date_diff('month', CAST(coorte || '-01' AS DATE), CAST(mes_referencia || '-01' AS DATE)) AS INTEGER) AS meses_desde,
       (SELECT count(*) FROM students t WHERE t.coorte = s.coorte) AS alunos, count(*) AS ativos,
       CAST(sum(horas_assistidas) AS DECIMAL(22,2)) AS horas
FROM months JOIN students s USING (cpf_padronizado)
WHERE horas_assistidas > 0 AND mes_referencia >= coorte GROUP BY ALL"""

COURSE_ENGAGEMENT_SQL = f"""WITH {_LATEST_CTES},
named AS (SELECT * REPLACE (nullif(nfc_normalize(lower({_trim('curso')})), '') AS curso) FROM latest),
sold AS (
  SELECT curso, count(*) AS vendas, CAST(sum(valor) AS DECIMAL(22,2)) AS receita, count(DISTINCT cpf_padronizado) AS alunos
  FROM named GROUP BY curso),
studied AS (
  SELECT curso, count(*) AS alunos_mes, sum(horas_assistidas) AS horas, avg(percentual_conclusao) AS conclusao
  FROM (SELECT DISTINCT curso, cpf_padronizado, mes_referencia FROM named) JOIN eng USING (cpf_padronizado, mes_referencia)
  GROUP BY curso)
SELECT sold.curso, vendas, receita, alunos, coalesce(alunos_mes, 0) AS alunos_mes,
       CAST(coalesce(horas, 0) AS DECIMAL(22,2)) AS horas_total, conclusao AS conclusao_media
FROM sold LEFT JOIN studied ON sold.curso IS NOT DISTINCT FROM studied.curso"""

REVENUE_RESTATEMENTS_SQL = f"""WITH {_SALES_CTES},
lines_by_month AS (
  SELECT *, substr(regexp_extract(arquivo, '_([0-9]{{8}})_', 1), 1, 4) || '-' || substr(regexp_extract(arquivo, '_([0-9]{{8}})_', 1), 5, 2) AS mes
  FROM clean),
known AS (
  SELECT m.mes AS mes_exportacao, l.mes_referencia, l.valor
  FROM (SELECT DISTINCT mes FROM lines_by_month) m JOIN lines_by_month l ON l.mes <= m.mes
  QUALIFY row_number() OVER (PARTITION BY m.mes, l.id_transacao ORDER BY l.arquivo DESC, l.linha DESC) = 1),
firsts AS (SELECT mes_referencia, min(mes) AS primeiro FROM lines_by_month GROUP BY 1),
grid AS (SELECT mes_referencia, mes AS mes_exportacao FROM firsts JOIN (SELECT DISTINCT mes FROM lines_by_month) ON mes >= primeiro),
totals AS (
  SELECT g.mes_referencia, g.mes_exportacao, count(k.mes_referencia) AS vendas, CAST(sum(k.valor) AS DECIMAL(22,2)) AS receita
  FROM grid g LEFT JOIN known k USING (mes_referencia, mes_exportacao) GROUP BY 1, 2)
SELECT *, coalesce(receita, 0) - coalesce(lag(receita) OVER (PARTITION BY mes_referencia ORDER BY mes_exportacao), 0) AS variacao FROM totals"""

STUDENT_TOTALS_SQL = f"""WITH {_LATEST_CTES},
bought AS (
  SELECT cpf_padronizado, count(*) AS compras, CAST(sum(valor) AS DECIMAL(22,2)) AS gasto,
         min(data_transacao) AS primeira_compra, max(data_transacao) AS ultima_compra
  FROM latest GROUP BY 1),
studied AS (
  SELECT cpf_padronizado, count(*) FILTER (horas_assistidas > 0) AS meses_ativos,
         max(mes_referencia) FILTER (horas_assistidas > 0) AS ultimo_mes_ativo, sum(horas_assistidas) AS horas
  FROM months GROUP BY 1)
SELECT coalesce(compras, 0) AS compras, gasto, primeira_compra, ultima_compra, coalesce(meses_ativos, 0) AS meses_ativos,
       ultimo_mes_ativo, CAST(coalesce(horas, 0) AS DECIMAL(22,2)) AS horas_total
FROM bought FULL JOIN studied USING (cpf_padronizado)"""

REPAIRED_FACTS_SQL = rf"""
SELECT * REPLACE (CASE WHEN regexp_full_match(cpf_aluno, '\*{{3}}\.[0-9]{{3}}\.[0-9]{{3}}-\*{{2}}') THEN cpf_aluno ELSE {_mask('cpf_aluno')} END AS cpf_aluno)
FROM fato_vendas
QUALIFY row_number() OVER (PARTITION BY id_transacao ORDER BY data_processamento_utc DESC) = 1"""

CURRENT_FACT_ENGAGEMENT_SQL = f"""WITH {_LATEST_CTES},
joined AS (
  SELECT f.*, l.cpf_padronizado IS NOT NULL AS conhecido, e.horas_assistidas AS horas, e.percentual_conclusao AS percentual
  FROM fato_vendas f LEFT JOIN latest l USING (id_transacao)
  LEFT JOIN eng e ON e.cpf_padronizado = l.cpf_padronizado AND e.mes_referencia = f.mes_referencia)
SELECT * EXCLUDE (conhecido, horas, percentual) REPLACE (
  CASE WHEN conhecido THEN horas ELSE horas_assistidas END AS horas_assistidas,
  CASE WHEN conhecido THEN percentual ELSE percentual_conclusao END AS percentual_conclusao,
  CASE WHEN conhecido AND (horas IS DISTINCT FROM horas_assistidas OR percentual IS DISTINCT FROM percentual_conclusao)
       THEN TIMESTAMPTZ '2026-01-01 00:00:00+00' ELSE data_processamento_utc END AS data_processamento_utc)
FROM joined"""

FACT_SOURCE_FILES_SQL = f"""WITH {_SALES_CTES},
repeated AS (SELECT arquivo FROM clean GROUP BY arquivo, id_transacao HAVING count(*) > 1),
loaded AS (SELECT id_transacao, max(arquivo) AS arquivo FROM clean WHERE arquivo NOT IN (SELECT arquivo FROM repeated) GROUP BY 1)
SELECT id_transacao, arquivo FROM loaded
UNION ALL SELECT id_transacao, NULL FROM fato_vendas WHERE id_transacao NOT IN (SELECT id_transacao FROM loaded)"""

ORACLE_SQL = {
    "count_facts": FACT_ROW_COUNT_SQL,
    "find_duplicate_keys": REPEATED_FACT_IDS_SQL,
    "list_unmasked": UNMASKED_FACT_CPFS_SQL,
    "check_masked": UNMASKED_FACT_CPF_COUNT_SQL,
    "check_unique_key": FACT_ID_UNIQUENESS_SQL,
    "extract_digits": SALES_DIGITS_SQL,
    "standardize_cpf": STANDARD_CPF_SQL,
    "mask_taxpayer_ids": MASKED_CPF_SQL,
    "standardize_postal_codes": STANDARD_POSTAL_CODE_SQL,
    "standardize_dates": STANDARD_SALE_DATE_SQL,
    "standardize_amounts": STANDARD_AMOUNT_SQL,
    "clean_transactions": CLEAN_SALES_SQL,
    "reject_invalid_rows": REJECTED_FILES_SQL,
    "batch_duplicate_ids": FILE_REPEATED_IDS_SQL,
    "distinct_postal_codes": SALE_POSTAL_CODES_SQL,
    "distinct_years": SALE_YEARS_SQL,
    "missing_lookup_keys": MISSING_LOOKUP_KEYS_SQL,
    "clean_engagement": NEWEST_ENGAGEMENT_SQL,
    "dedup_keep_last": NEWEST_ENGAGEMENT_SQL,
    "sales_with_engagement": SALES_WITH_ENGAGEMENT_SQL,
    "engagement_coverage_by_month": ENGAGEMENT_COVERAGE_SQL,
    "late_sales": LATE_SALES_SQL,
    "engagement_retention_by_cohort": COHORT_RETENTION_SQL,
    "course_engagement_report": COURSE_ENGAGEMENT_SQL,
    "revenue_restatements": REVENUE_RESTATEMENTS_SQL,
    "refresh_fact_engagement": CURRENT_FACT_ENGAGEMENT_SQL,
}

"""Plain SQL statements of what several queries return, for cross-checking.

Each statement runs on DuckDB over the seven input tables registered as views
under their own names.  They restate the rules of the queries in a different
engine and style (whole-table windows, ``QUALIFY``), so a test that compares
both catches mistakes in either.  Queries whose results depend on bin
packing or on the allocation have no statement here; their tests check laws
and brute-force results instead.
"""

from __future__ import annotations

# Run settings as one row.
SETTINGS = """
p AS (
  SELECT
    max(CASE WHEN chave = 'ano_planejamento' THEN CAST(trim(valor) AS BIGINT) END) AS y,
    max(CASE WHEN chave = 'otimiza_dentro_do_ano' THEN CAST(trim(valor) AS BIGINT) END) AS i,
    max(CASE WHEN chave = 'possibilita_abertura_novas_turmas' THEN CAST(trim(valor) AS BIGINT) END) AS o,
    max(CASE WHEN chave = 'qtd_max_alunos' THEN CAST(trim(valor) AS BIGINT) END) AS m,
    max(CASE WHEN chave = 'qtd_professores_acd' THEN CAST(trim(valor) AS BIGINT) END) AS acd,
    max(CASE WHEN chave = 'qtd_professores_pedagogico' THEN CAST(trim(valor) AS BIGINT) END) AS ped,
    max(CASE WHEN chave = 'custo_professor' THEN CAST(trim(valor) AS BIGINT) END) AS cp,
    max(CASE WHEN chave = 'custo_aluno' THEN CAST(trim(valor) AS BIGINT) END) AS cs,
    max(CASE WHEN chave = 'limite_custo' THEN CAST(trim(valor) AS BIGINT) END) AS b
  FROM parametro
)"""

# Sign-up time parsing: the accepted layouts, then a calendar-checked parse.
PARSE_TIME = """
CASE WHEN regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
       OR regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
     THEN try_strptime(s, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M', '%d/%m/%Y', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
END"""

CONTACTS = "email_aluno, telefone_aluno, nome_responsavel, telefone_responsavel, nome_escola_origem"

# Next year's enrolled roster.
ENROLLED = """
kept_enrolled AS (
  SELECT * FROM aluno WHERE continua = 1
  QUALIFY row_number() OVER (PARTITION BY cpf ORDER BY id) = 1
),
enrolled AS (
  SELECT 'matriculado_' || CAST(k.id AS VARCHAR) AS cod, k.id, k.nome, k.cpf, k.turma_id AS cluster,
         t.escola_id, t.serie_id + (1 - k.reprova) * (1 - p.i) AS serie_id,
         k.email_aluno, k.telefone_aluno, k.nome_responsavel, k.telefone_responsavel, k.nome_escola_origem
  FROM kept_enrolled k LEFT JOIN turma t ON t.turma_id = k.turma_id CROSS JOIN p
  WHERE t.serie_id + (1 - k.reprova) * (1 - p.i) IN (SELECT serie_id FROM serie WHERE ativa = 1)
)"""

# Next year's applicant roster with sign-up weights.
APPLICANTS = f"""
kept_forms AS (
  SELECT * FROM (SELECT DISTINCT * FROM formulario_inscricao)
  QUALIFY row_number() OVER (PARTITION BY cpf ORDER BY id) = 1
),
projected_forms AS (
  SELECT f.*, f.serie_id + (p.y - f.ano_referencia) * (1 - p.i) AS serie_proj,
         regexp_replace(f.data_inscricao, '^\\s+|\\s+$', '', 'g') AS s
  FROM kept_forms f CROSS JOIN p
),
parsed_forms AS (
  SELECT *, {PARSE_TIME} AS ts
  FROM projected_forms
  WHERE serie_proj IN (SELECT serie_id FROM serie WHERE ativa = 1)
),
ranked_forms AS (
  SELECT *,
         CASE WHEN ts IS NOT NULL THEN dense_rank() OVER (PARTITION BY ts IS NULL ORDER BY ts DESC) END AS r,
         count(*) OVER () AS n
  FROM parsed_forms
),
applicants AS (
  SELECT 'formulario_' || CAST(id AS VARCHAR) AS cod, id, nome, cpf, escola_id, serie_proj AS serie_id,
         ts AS data_inscricao, CAST(NULL AS INTEGER) AS status_id,
         coalesce(r / n, 0.0) AS peso_inscricao, r AS rank_inscricao, {CONTACTS}
  FROM ranked_forms
)"""

DEMAND = """
demand AS (
  SELECT escola_id, serie_id, sum(m) AS matriculados, sum(f) AS formulario, sum(m) + sum(f) AS demanda
  FROM (
    SELECT escola_id, serie_id, 1 AS m, 0 AS f FROM enrolled WHERE escola_id IS NOT NULL
    UNION ALL
    SELECT a.escola_id, a.serie_id, 0, 1 FROM applicants a CROSS JOIN p
    WHERE a.escola_id IS NOT NULL AND a.serie_id <= 100 * p.o
  )
  GROUP BY escola_id, serie_id
  HAVING sum(m) + sum(f) > 0
)"""

ROOMS = """
rooms AS (
  SELECT d.escola_id, d.serie_id, t.turma_id AS turma_atual, d.demanda,
         CASE WHEN t.turma_id IS NULL THEN 2 ELSE d.demanda // p.m + 1 END AS salas
  FROM demand d
  LEFT JOIN turma t ON t.escola_id = d.escola_id AND t.serie_id = d.serie_id
  CROSS JOIN p
)"""

CANDIDATES = """
candidates AS (
  SELECT row_number() OVER (ORDER BY r.escola_id, r.serie_id, r.turma_atual NULLS FIRST, g.sala) AS turma_id,
         rg.nome || '_' || substr(s.nome, 1, 1) ||
           CASE g.sala WHEN 1 THEN 'A' WHEN 2 THEN 'B' WHEN 3 THEN 'C' WHEN 4 THEN 'D' END AS nome,
         r.escola_id, r.serie_id, CAST(NULL AS INTEGER) AS aprova,
         p.m AS qtd_max_alunos, p.acd AS qtd_professores_acd, p.ped AS qtd_professores_pedagogico
  FROM rooms r
  CROSS JOIN LATERAL (SELECT unnest(range(1, CAST(r.salas AS BIGINT) + 1)) AS sala) g
  LEFT JOIN escola e ON e.escola_id = r.escola_id
  LEFT JOIN serie s ON s.serie_id = r.serie_id
  LEFT JOIN regiao rg ON rg.regiao_id = e.regiao_id
  CROSS JOIN p
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


LOAD_PARAMETERS_SQL = _with(SETTINGS) + """
SELECT y AS ano_planejamento, i AS otimiza_dentro_do_ano, o AS possibilita_abertura_novas_turmas,
       m AS qtd_max_alunos, acd AS qtd_professores_acd, ped AS qtd_professores_pedagogico,
       cp AS custo_professor, cs AS custo_aluno, b AS limite_custo
FROM p"""

ENROLLED_ROSTER_SQL = _with(SETTINGS, ENROLLED) + "\nSELECT * FROM enrolled"

APPLICANT_ROSTER_SQL = _with(SETTINGS, APPLICANTS) + f"""
SELECT cod, id, nome, cpf, escola_id, serie_id, data_inscricao, status_id, peso_inscricao, {CONTACTS}
FROM applicants"""

SIGNUP_PRIORITY_SQL = _with(SETTINGS, APPLICANTS) + """
SELECT id, data_inscricao, rank_inscricao, peso_inscricao FROM applicants"""

CELL_DEMAND_SQL = _with(SETTINGS, ENROLLED, APPLICANTS, DEMAND) + "\nSELECT * FROM demand"

EXISTING_CLASS_CAPACITY_SQL = _with(SETTINGS) + """
SELECT escola_id, serie_id, count(*) AS quantidade, count(*) * max(p.m) AS capacidade
FROM turma CROSS JOIN p
WHERE escola_id IS NOT NULL AND serie_id IS NOT NULL
GROUP BY escola_id, serie_id"""

CELL_ROOM_PLAN_SQL = _with(SETTINGS, ENROLLED, APPLICANTS, DEMAND, ROOMS) + "\nSELECT * FROM rooms"

CANDIDATE_CLASSES_SQL = _with(SETTINGS, ENROLLED, APPLICANTS, DEMAND, ROOMS, CANDIDATES) + "\nSELECT * FROM candidates"

GRADE_WEIGHTS_SQL = _with(SETTINGS, ENROLLED, APPLICANTS, DEMAND, ROOMS, CANDIDATES) + """
SELECT serie_id, max_serie, (max_serie - serie_id) / (5.0 * max_serie) AS peso_serie
FROM (SELECT DISTINCT serie_id, (SELECT max(serie_id) + 1 FROM candidates) AS max_serie FROM candidates)"""

COHORT_BLOCKS_SQL = _with(SETTINGS, ENROLLED) + """
SELECT escola_id, serie_id, cluster, count(*) AS tamanho, count(*) > max(p.m) AS excede
FROM enrolled CROSS JOIN p
GROUP BY escola_id, serie_id, cluster"""

CLASSMATE_PAIRS_SQL = _with(SETTINGS, ENROLLED) + """
SELECT a.cod, b.cod AS cod_colega, a.cluster, a.escola_id, a.serie_id
FROM enrolled a JOIN enrolled b
  ON a.cluster = b.cluster AND a.escola_id = b.escola_id AND a.serie_id = b.serie_id"""

WAITLIST_RANKING_SQL = _with(SETTINGS, ENROLLED, APPLICANTS, DEMAND, ROOMS, CANDIDATES) + """,
weights AS (
  SELECT serie_id, (max_serie - serie_id) / (5.0 * max_serie) AS peso_serie
  FROM (SELECT DISTINCT serie_id, (SELECT max(serie_id) + 1 FROM candidates) AS max_serie FROM candidates)
)
SELECT a.escola_id, a.serie_id, a.id, a.peso_inscricao,
       row_number() OVER (PARTITION BY a.escola_id, a.serie_id ORDER BY a.peso_inscricao DESC, a.id) AS posicao,
       a.peso_inscricao * w.peso_serie AS ganho
FROM applicants a LEFT JOIN weights w ON w.serie_id = a.serie_id
WHERE a.escola_id IS NOT NULL"""

PERSON_CLASS_OPTIONS_SQL = _with(SETTINGS, ENROLLED, APPLICANTS, DEMAND, ROOMS, CANDIDATES) + """
SELECT x.cod, x.escola_id, x.serie_id, c.turma_id, c.nome
FROM (SELECT cod, escola_id, serie_id FROM enrolled UNION ALL SELECT cod, escola_id, serie_id FROM applicants) x
JOIN candidates c ON c.escola_id = x.escola_id AND c.serie_id = x.serie_id"""

PROJECTED_GRADES_SQL = _with(SETTINGS) + """
SELECT roster, id, serie_atual, serie_projetada,
       coalesce(serie_projetada IN (SELECT serie_id FROM serie WHERE ativa = 1), false) AS ofertada
FROM (
  SELECT 'aluno' AS roster, a.id, t.serie_id AS serie_atual,
         t.serie_id + (1 - a.reprova) * (1 - p.i) AS serie_projetada
  FROM aluno a LEFT JOIN turma t ON t.turma_id = a.turma_id CROSS JOIN p
  UNION ALL
  SELECT 'formulario_inscricao', f.id, f.serie_id, f.serie_id + (p.y - f.ano_referencia) * (1 - p.i)
  FROM (SELECT DISTINCT * FROM formulario_inscricao) f CROSS JOIN p
)"""

APPLICANT_OVERLAP_SQL = _with(SETTINGS, ENROLLED, APPLICANTS) + """
SELECT e.cpf, e.id AS id_matriculado, e.escola_id AS escola_matriculado, e.serie_id AS serie_matriculado,
       a.id AS id_formulario, a.escola_id AS escola_formulario, a.serie_id AS serie_formulario
FROM enrolled e JOIN applicants a ON a.cpf = e.cpf"""

CPF_LAYOUT_DUPLICATES_SQL = """
WITH rows AS (
  SELECT cpf, 1 AS la, NULL::BIGINT AS fid FROM aluno WHERE cpf IS NOT NULL
  UNION ALL
  SELECT cpf, 0, id FROM (SELECT DISTINCT id, cpf FROM formulario_inscricao) WHERE cpf IS NOT NULL
),
digits AS (SELECT regexp_replace(cpf, '[^0-9]', '', 'g') AS digitos, cpf, la, fid FROM rows)
SELECT digitos, count(DISTINCT cpf) AS variantes, sum(la) AS linhas_aluno, count(DISTINCT fid) AS linhas_formulario
FROM digits WHERE digitos <> ''
GROUP BY digitos HAVING count(DISTINCT cpf) >= 2"""

DUPLICATE_PERSON_REPORT_SQL = """
SELECT 'aluno' AS roster, cpf, count(*) AS linhas, min(id) AS kept_id, list_sort(list(id)) AS ids
FROM (SELECT DISTINCT cpf, id FROM aluno) GROUP BY cpf HAVING count(*) >= 2
UNION ALL
SELECT 'formulario_inscricao', cpf, count(*), min(id), list_sort(list(id))
FROM (SELECT DISTINCT cpf, id FROM formulario_inscricao) GROUP BY cpf HAVING count(*) >= 2"""

LATE_FORMS_SQL = f"""
WITH forms AS (
  SELECT id, {PARSE_TIME} AS t
  FROM (SELECT DISTINCT id, regexp_replace(data_inscricao, '^\\s+|\\s+$', '', 'g') AS s FROM formulario_inscricao)
),
timed AS (
  SELECT id, t, max(t) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM forms WHERE t IS NOT NULL
)
SELECT id, t AS data_inscricao, prior, CAST(floor(date_diff('second', t, prior) / 86400) AS BIGINT) AS dias_atraso
FROM timed WHERE date_diff('second', t, prior) > 2592000"""

REGION_DEMAND_REPORT_SQL = _with(SETTINGS, ENROLLED, APPLICANTS, DEMAND) + """,
existing AS (
  SELECT escola_id, serie_id, count(*) AS quantidade FROM turma
  WHERE escola_id IS NOT NULL AND serie_id IS NOT NULL GROUP BY ALL
)
SELECT rg.nome AS regiao, d.serie_id, any_value(s.nome) AS grade, count(*) AS escolas,
       sum(d.matriculados) AS matriculados, sum(d.formulario) AS formulario, sum(d.demanda) AS demanda,
       sum(coalesce(x.quantidade, 0)) AS turmas_atuais
FROM demand d
LEFT JOIN escola e ON e.escola_id = d.escola_id
LEFT JOIN regiao rg ON rg.regiao_id = e.regiao_id
LEFT JOIN existing x ON x.escola_id = d.escola_id AND x.serie_id = d.serie_id
LEFT JOIN serie s ON s.serie_id = d.serie_id
GROUP BY rg.nome, d.serie_id"""

SIGNUP_QUARANTINE_SQL = _with(SETTINGS) + f""",
forms AS (
  SELECT f.*, f.serie_id + (p.y - f.ano_referencia) * (1 - p.i) AS serie_proj,
         regexp_replace(f.data_inscricao, '^\\s+|\\s+$', '', 'g') AS s
  FROM (SELECT DISTINCT * FROM formulario_inscricao) f CROSS JOIN p
),
flagged AS (
  SELECT id, serie_id, ano_referencia, data_inscricao,
    CASE
      WHEN cpf IS NULL THEN 'cpf_nulo'
      WHEN escola_id IS NULL OR escola_id NOT IN (SELECT escola_id FROM escola WHERE escola_id IS NOT NULL) THEN 'escola_desconhecida'
      WHEN serie_proj IS NULL OR serie_proj NOT IN (SELECT serie_id FROM serie WHERE ativa = 1) THEN 'serie_fora_da_oferta'
      WHEN ({PARSE_TIME}) IS NULL THEN 'data_invalida'
    END AS motivo
  FROM forms
)
SELECT id, motivo, serie_id, ano_referencia, data_inscricao FROM flagged WHERE motivo IS NOT NULL"""

RAW_INPUT_CHECK_SQL = _with(SETTINGS) + """,
a AS (
  SELECT
    count(*) FILTER (WHERE cpf IS NULL) AS cpf_nulo,
    count(*) FILTER (WHERE cpf IS NOT NULL AND cpf IN (SELECT cpf FROM aluno GROUP BY cpf HAVING count(*) > 1)) AS cpf_repetido,
    count(*) FILTER (WHERE turma_id IS NULL OR turma_id NOT IN (SELECT turma_id FROM turma WHERE turma_id IS NOT NULL)) AS turma_desconhecida,
    count(*) FILTER (WHERE reprova IS NULL OR continua IS NULL) AS flag_nula
  FROM aluno
),
f AS (
  SELECT
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM formulario_inscricao)) AS linha_repetida,
    count(*) FILTER (WHERE cpf IS NULL) AS cpf_nulo,
    count(*) FILTER (WHERE cpf IN (SELECT cpf FROM formulario_inscricao WHERE cpf IS NOT NULL GROUP BY cpf HAVING count(DISTINCT id) > 1)) AS cpf_repetido,
    count(*) FILTER (WHERE escola_id IS NULL OR escola_id NOT IN (SELECT escola_id FROM escola WHERE escola_id IS NOT NULL)) AS escola_desconhecida,
    count(*) FILTER (WHERE serie_id IS NULL OR serie_id NOT IN (SELECT serie_id FROM serie WHERE serie_id IS NOT NULL)) AS serie_desconhecida,
    count(*) FILTER (WHERE ano_referencia IS NULL OR ano_referencia NOT BETWEEN (SELECT y FROM p) - 5 AND (SELECT y FROM p)) AS ano_invalido,
    count(*) FILTER (WHERE (""" + PARSE_TIME + """) IS NULL) AS data_invalida
  FROM (SELECT *, regexp_replace(data_inscricao, '^\\s+|\\s+$', '', 'g') AS s FROM formulario_inscricao)
),
t AS (
  SELECT
    count(*) FILTER (WHERE escola_id IS NULL OR escola_id NOT IN (SELECT escola_id FROM escola WHERE escola_id IS NOT NULL)) AS escola_desconhecida,
    count(*) FILTER (WHERE serie_id IS NULL OR serie_id NOT IN (SELECT serie_id FROM serie WHERE serie_id IS NOT NULL)) AS serie_desconhecida
  FROM turma
),
e AS (
  SELECT count(*) FILTER (WHERE regiao_id IS NULL OR regiao_id NOT IN (SELECT regiao_id FROM regiao WHERE regiao_id IS NOT NULL)) AS regiao_desconhecida
  FROM escola
)
SELECT 'aluno' AS tabela, 'cpf_nulo' AS verificacao, cpf_nulo AS linhas FROM a
UNION ALL SELECT 'aluno', 'cpf_repetido', cpf_repetido FROM a
UNION ALL SELECT 'aluno', 'turma_desconhecida', turma_desconhecida FROM a
UNION ALL SELECT 'aluno', 'flag_nula', flag_nula FROM a
UNION ALL SELECT 'formulario_inscricao', 'linha_repetida', linha_repetida FROM f
UNION ALL SELECT 'formulario_inscricao', 'cpf_nulo', cpf_nulo FROM f
UNION ALL SELECT 'formulario_inscricao', 'cpf_repetido', cpf_repetido FROM f
UNION ALL SELECT 'formulario_inscricao', 'escola_desconhecida', escola_desconhecida FROM f
UNION ALL SELECT 'formulario_inscricao', 'serie_desconhecida', serie_desconhecida FROM f
UNION ALL SELECT 'formulario_inscricao', 'ano_invalido', ano_invalido FROM f
UNION ALL SELECT 'formulario_inscricao', 'data_invalida', data_invalida FROM f
UNION ALL SELECT 'turma', 'escola_desconhecida', escola_desconhecida FROM t
UNION ALL SELECT 'turma', 'serie_desconhecida', serie_desconhecida FROM t
UNION ALL SELECT 'escola', 'regiao_desconhecida', regiao_desconhecida FROM e"""

APPLICANT_PERSON_MERGE_SQL = """
SELECT f.cpf, f.id, f.nome, f.escola_id, f.serie_id, f.ano_referencia, f.data_inscricao, c.formularios
FROM (
  SELECT * FROM (SELECT DISTINCT * FROM formulario_inscricao)
  QUALIFY row_number() OVER (PARTITION BY cpf ORDER BY id) = 1
) f
JOIN (SELECT cpf, count(DISTINCT id) AS formularios FROM formulario_inscricao GROUP BY cpf) c
  ON c.cpf IS NOT DISTINCT FROM f.cpf"""

SIGNUP_STREAM_INTAKE_SQL = _with(SETTINGS, APPLICANTS) + f"""
SELECT cod, id, nome, cpf, escola_id, serie_id, data_inscricao, status_id, {CONTACTS} FROM applicants"""

SIGNUP_STREAM_DEMAND_SQL = _with(SETTINGS, APPLICANTS) + """
SELECT escola_id, serie_id, count(*) AS applicants FROM applicants
WHERE escola_id IS NOT NULL GROUP BY escola_id, serie_id"""

SIGNUP_STREAM_WAITLIST_SQL = _with(SETTINGS, APPLICANTS) + """
SELECT escola_id, serie_id, id, peso_inscricao,
       row_number() OVER (PARTITION BY escola_id, serie_id ORDER BY peso_inscricao DESC, id) AS posicao
FROM applicants WHERE escola_id IS NOT NULL"""

SIGNUP_DAILY_VOLUME_SQL = f"""
WITH forms AS (
  SELECT DISTINCT id, cpf, regexp_replace(data_inscricao, '^\\s+|\\s+$', '', 'g') AS s FROM formulario_inscricao
),
parsed AS (SELECT id, cpf, {PARSE_TIME} AS t FROM forms)
SELECT CAST(t AS DATE) AS dia, count(DISTINCT id) AS formularios, count(DISTINCT cpf) AS pessoas
FROM parsed WHERE t IS NOT NULL GROUP BY 1"""

PLAN_AUDIT_SQL = _with(SETTINGS, ENROLLED, APPLICANTS, DEMAND, ROOMS, CANDIDATES) + """,
people AS (
  SELECT escola_id, serie_id FROM enrolled WHERE escola_id IS NOT NULL
  UNION ALL SELECT escola_id, serie_id FROM applicants WHERE escola_id IS NOT NULL
),
seated AS (
  SELECT x.escola_id, x.serie_id, count(*) AS pessoas
  FROM people x WHERE EXISTS (SELECT 1 FROM candidates c WHERE c.escola_id = x.escola_id AND c.serie_id = x.serie_id)
  GROUP BY ALL
)
SELECT 'capacidade' AS regra, escola_id, serie_id, pessoas AS atual, p.m AS limite
FROM seated CROSS JOIN p WHERE pessoas > p.m
UNION ALL
SELECT 'orcamento', NULL, NULL, sum(pessoas) * max(p.cs) + count(*) * max((p.acd + p.ped) * p.cp), max(p.b)
FROM seated CROSS JOIN p
HAVING sum(pessoas) * max(p.cs) + count(*) * max((p.acd + p.ped) * p.cp) > max(p.b)"""


def statements() -> dict[str, str]:
    """Query name -> DuckDB SQL of its result."""
    return {
        "load_parameters": LOAD_PARAMETERS_SQL,
        "enrolled_roster": ENROLLED_ROSTER_SQL,
        "applicant_roster": APPLICANT_ROSTER_SQL,
        "signup_priority": SIGNUP_PRIORITY_SQL,
        "cell_demand": CELL_DEMAND_SQL,
        "existing_class_capacity": EXISTING_CLASS_CAPACITY_SQL,
        "cell_room_plan": CELL_ROOM_PLAN_SQL,
        "candidate_classes": CANDIDATE_CLASSES_SQL,
        "grade_weights": GRADE_WEIGHTS_SQL,
        "cohort_blocks": COHORT_BLOCKS_SQL,
        "classmate_pairs": CLASSMATE_PAIRS_SQL,
        "waitlist_ranking": WAITLIST_RANKING_SQL,
        "person_class_options": PERSON_CLASS_OPTIONS_SQL,
        "projected_grades": PROJECTED_GRADES_SQL,
        "applicant_overlap": APPLICANT_OVERLAP_SQL,
        "cpf_layout_duplicates": CPF_LAYOUT_DUPLICATES_SQL,
        "duplicate_person_report": DUPLICATE_PERSON_REPORT_SQL,
        "late_forms": LATE_FORMS_SQL,
        "region_demand_report": REGION_DEMAND_REPORT_SQL,
        "signup_quarantine": SIGNUP_QUARANTINE_SQL,
        "raw_input_check": RAW_INPUT_CHECK_SQL,
        "applicant_person_merge": APPLICANT_PERSON_MERGE_SQL,
        "signup_stream_intake": SIGNUP_STREAM_INTAKE_SQL,
        "signup_stream_demand": SIGNUP_STREAM_DEMAND_SQL,
        "signup_stream_waitlist": SIGNUP_STREAM_WAITLIST_SQL,
        "signup_daily_volume": SIGNUP_DAILY_VOLUME_SQL,
        "plan_audit": PLAN_AUDIT_SQL,
    }

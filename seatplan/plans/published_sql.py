"""Plain DuckDB SQL of what the jobs on published plans return, for cross-checking."""

from __future__ import annotations

from .sql_statements import APPLICANTS, ENROLLED, SETTINGS

# Seats of all complete runs, once per person and run; n is 1 for the newest run.
SEATS = """
runs AS (SELECT *, row_number() OVER (ORDER BY execucao_id DESC) AS n FROM execucao WHERE completa = 1),
seats AS (
  SELECT r.n, r.execucao_id, r.publicada_em, s.origem, s.id, s.turma_id
  FROM (
    SELECT linha_id, execucao_id, 'matriculado' AS origem, aluno_id AS id, turma_id FROM pub_alunos
    UNION ALL SELECT linha_id, execucao_id, 'formulario', formulario_id, turma_id FROM pub_formulario
  ) s JOIN runs r USING (execucao_id)
  QUALIFY row_number() OVER (PARTITION BY execucao_id, origem, id ORDER BY linha_id) = 1
)"""

# A class at place k by falling size ends with q + 1 people for k up to the remainder, else with q.
CLASS_SIZE_BALANCE = f"""
WITH {SEATS},
sizes AS (
  SELECT t.escola_id, t.serie_id, t.turma_id, count(*) AS size
  FROM seats s JOIN pub_turmas t USING (turma_id) WHERE s.n = 1 GROUP BY ALL
),
places AS (
  SELECT *, row_number() OVER (PARTITION BY escola_id, serie_id ORDER BY size DESC) AS k,
         sum(size) OVER (PARTITION BY escola_id, serie_id) AS people, count(*) OVER (PARTITION BY escola_id, serie_id) AS classes
  FROM sizes
)
SELECT escola_id, serie_id, count(*) AS turmas, sum(size) AS alunos, min(size) AS menor, max(size) AS maior,
       max(size) - min(size) AS diferenca,
       sum(greatest(0, size - people // classes - CASE WHEN k <= people % classes THEN 1 ELSE 0 END)) AS mudancas
FROM places GROUP BY escola_id, serie_id
"""

PLAN_DIFF = f"""
WITH {SEATS},
people AS (
  SELECT 'matriculado' AS origem, id, nome, email_aluno, telefone_aluno, nome_responsavel, telefone_responsavel FROM aluno
  UNION ALL
  SELECT DISTINCT 'formulario', id, nome, email_aluno, telefone_aluno, nome_responsavel, telefone_responsavel FROM formulario_inscricao
),
both_runs AS (
  SELECT origem, id, max(turma_id) FILTER (n = 2) AS turma_antes, max(turma_id) FILTER (n = 1) AS turma_depois
  FROM seats WHERE n <= 2 AND (SELECT count(*) FROM runs) >= 2 GROUP BY origem, id
)
SELECT b.origem, b.id,
       CASE WHEN turma_antes IS NULL THEN 'entrou' WHEN turma_depois IS NULL THEN 'saiu' ELSE 'trocou' END AS mudanca,
       turma_antes, turma_depois, t.nome AS nome_turma, p.nome, email_aluno, telefone_aluno, nome_responsavel, telefone_responsavel
FROM both_runs b LEFT JOIN people p ON p.origem = b.origem AND p.id = b.id LEFT JOIN pub_turmas t ON t.turma_id = b.turma_depois
WHERE turma_antes IS DISTINCT FROM turma_depois
"""

WAITLIST_OFFER_WAVE = f"""
WITH {SETTINGS}, {APPLICANTS}, {SEATS},
classes AS (
  SELECT turma_id, count(*) FILTER (gone) AS freed, count(*) FILTER (NOT gone) AS stay
  FROM (
    SELECT turma_id, origem = 'matriculado' AND EXISTS (
      SELECT 1 FROM desistencia d WHERE d.aluno_id = s.id AND d.saiu_em > s.publicada_em) AS gone
    FROM seats s WHERE n = 1
  ) GROUP BY turma_id
),
offers AS (
  SELECT t.escola_id, t.serie_id, sum(greatest(0, least(freed, p.m - stay))) AS free
  FROM classes JOIN pub_turmas t USING (turma_id) CROSS JOIN p GROUP BY ALL
),
line AS (
  SELECT *, row_number() OVER (PARTITION BY escola_id, serie_id ORDER BY peso_inscricao DESC, id) AS ordem
  FROM applicants WHERE id NOT IN (SELECT id FROM seats WHERE n = 1 AND origem = 'formulario')
)
SELECT l.escola_id, l.serie_id, ordem, id, peso_inscricao, nome, email_aluno, telefone_aluno, nome_responsavel, telefone_responsavel
FROM line l JOIN offers o ON o.escola_id = l.escola_id AND o.serie_id = l.serie_id WHERE ordem <= free
"""

PUBLISHED_PLAN_REVIEW = f"""
WITH {SETTINGS}, {ENROLLED}, {APPLICANTS}, {SEATS},
top AS (SELECT 1 + max(serie_id) AS s FROM pub_turmas),
placed AS (
  SELECT x.execucao_id, x.origem, x.turma_id, r.id IS NOT NULL AS known, r.cluster, r.escola_id, r.serie_id, r.w,
         coalesce(t.escola_id = r.escola_id AND t.serie_id = r.serie_id, false) AS at_home
  FROM seats x
  LEFT JOIN (
    SELECT 'matriculado' AS origem, id, cluster, escola_id, serie_id, 1.0 AS w FROM enrolled
    UNION ALL SELECT 'formulario', id, NULL, escola_id, serie_id, peso_inscricao FROM applicants
  ) r ON r.origem = x.origem AND r.id = x.id
  LEFT JOIN pub_turmas t ON t.turma_id = x.turma_id
),
figures AS (
  SELECT execucao_id, count(*) FILTER (NOT known) AS desconhecidos,
         count(*) FILTER (known AND origem = 'matriculado') AS e, count(*) FILTER (known AND origem = 'formulario') AS a,
         count(DISTINCT turma_id) FILTER (known) AS k, count(*) FILTER (known AND NOT at_home) AS fora,
         coalesce(sum(w * (s - serie_id) / (5.0 * s)) FILTER (known), 0) AS worth
  FROM placed CROSS JOIN top GROUP BY execucao_id
),
crowded AS (
  SELECT execucao_id, count(*) AS n FROM (
    SELECT execucao_id, turma_id FROM placed CROSS JOIN p WHERE known GROUP BY ALL HAVING count(*) > max(p.m)
  ) GROUP BY execucao_id
),
split AS (
  SELECT execucao_id, count(*) AS n FROM (
    SELECT execucao_id FROM placed WHERE known AND origem = 'matriculado'
    GROUP BY execucao_id, cluster, escola_id, serie_id HAVING count(DISTINCT turma_id) > 1
  ) GROUP BY execucao_id
)
SELECT r.execucao_id, coalesce(worth - 0.01 * (p.m * k - e - a), 0) AS objective,
       coalesce(e, 0) AS seated_enrolled, coalesce(a, 0) AS seated_applicants, coalesce(k, 0) AS open_classes,
       coalesce(p.cs * (e + a) + (p.acd + p.ped) * p.cp * k, 0) AS total_cost, coalesce(desconhecidos, 0) AS desconhecidos,
       (SELECT count(*) FROM enrolled) - coalesce(e, 0) AS sem_turma, coalesce(s.n, 0) AS blocos_divididos,
       coalesce(fora, 0) AS fora_da_celula, coalesce(c.n, 0) AS turmas_lotadas,
       coalesce(p.cs * (e + a) + (p.acd + p.ped) * p.cp * k, 0) > p.b AS acima_do_orcamento
FROM runs r CROSS JOIN p LEFT JOIN figures f USING (execucao_id) LEFT JOIN crowded c USING (execucao_id) LEFT JOIN split s USING (execucao_id)
"""

RETENTION_BY_ENTRY_YEAR = """
WITH RECURSIVE years AS (
  SELECT * FROM historico_aluno QUALIFY row_number() OVER (PARTITION BY aluno_id, ano ORDER BY historico_id) = 1
),
entry AS (SELECT aluno_id, ano AS ano_entrada, escola_id FROM years QUALIFY row_number() OVER (PARTITION BY aluno_id ORDER BY ano) = 1),
last AS (SELECT max(ano) AS y FROM years),
stays AS (
  SELECT aluno_id, escola_id, ano_entrada, 0 AS anos, true AS here FROM entry
  UNION ALL
  SELECT s.aluno_id, s.escola_id, s.ano_entrada, s.anos + 1, s.here AND coalesce(y.continua = 1, false)
  FROM stays s CROSS JOIN last LEFT JOIN years y ON y.aluno_id = s.aluno_id AND y.ano = s.ano_entrada + s.anos
  WHERE s.ano_entrada + s.anos <= last.y
)
SELECT escola_id, ano_entrada, anos, count(*) AS alunos, count(*) FILTER (here) AS ficaram, count(*) FILTER (here) / count(*) AS taxa
FROM stays WHERE anos > 0 GROUP BY escola_id, ano_entrada, anos
"""

STATEMENTS = {
    "class_size_balance": CLASS_SIZE_BALANCE,
    "plan_diff": PLAN_DIFF,
    "waitlist_offer_wave": WAITLIST_OFFER_WAVE,
    "published_plan_review": PUBLISHED_PLAN_REVIEW,
    "retention_by_entry_year": RETENTION_BY_ENTRY_YEAR,
}

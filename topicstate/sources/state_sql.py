"""The file-state relations written as DuckDB SQL.

These common table expressions restate, independently of the Spark code, how
raw lines are parsed and how a file's state is chosen.  Query modules append
their own ``SELECT`` to ``FILE_STATE_CTES`` to get an independent statement of
their result; tests run it in DuckDB over the same Parquet tables.
"""

# Relations: lines (one per file_id, line_no), rules (per file), classified
# (every data line with its first failing rule), ingested, quarantined,
# loaded (state_tokens without copies) and file_state.
FILE_STATE_CTES = r"""
lines AS (
  SELECT file_id, line_no, arg_min(line, received_at) AS line
  FROM state_lines GROUP BY file_id, line_no
),
headers AS (
  SELECT file_id, string_split(line, ' ') AS h FROM lines WHERE line_no = 0
),
rules AS (
  SELECT f.file_id, f.run_id, r.n_topics,
         f.codec IN ('gzip', 'bzip2', 'none')
           AND len(list_filter(string_split(f.path, '/'), lambda p: starts_with(p, '_'))) = 0 AS accepted,
         coalesce(len(h) = 6
           AND coalesce(list_position(h, '#doc'), 0) > 0 AND coalesce(list_position(h, 'source'), 0) > 0
           AND coalesce(list_position(h, 'pos'), 0) > 0 AND coalesce(list_position(h, 'typeindex'), 0) > 0
           AND coalesce(list_position(h, 'type'), 0) > 0 AND coalesce(list_position(h, 'topic'), 0) > 0,
           false) AS has_header,
         list_position(h, '#doc') AS at_doc, list_position(h, 'source') AS at_source,
         list_position(h, 'pos') AS at_pos, list_position(h, 'typeindex') AS at_typeindex,
         list_position(h, 'type') AS at_type, list_position(h, 'topic') AS at_topic
  FROM state_files f LEFT JOIN runs r USING (run_id) LEFT JOIN headers USING (file_id)
),
split_lines AS (
  SELECT l.file_id, l.line_no, l.line, r.accepted, r.has_header, r.n_topics,
         string_split(l.line, ' ') AS f, r.at_doc, r.at_source, r.at_pos, r.at_typeindex, r.at_type, r.at_topic
  FROM lines l JOIN rules r USING (file_id)
  WHERE l.line_no <> 0 AND NOT starts_with(l.line, '#')
    AND NOT regexp_full_match(l.line, '[ \t\n\x0B\f\r]*')
),
fields AS (
  SELECT *,
         CASE WHEN has_header THEN f[at_doc] END AS t_doc,
         CASE WHEN has_header THEN f[at_source] END AS t_source,
         CASE WHEN has_header THEN f[at_pos] END AS t_pos,
         CASE WHEN has_header THEN f[at_typeindex] END AS t_typeindex,
         CASE WHEN has_header THEN f[at_type] END AS t_type,
         CASE WHEN has_header THEN f[at_topic] END AS t_topic
  FROM split_lines
),
typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(t_doc, '[+-]?[0-9]+') THEN TRY_CAST(t_doc AS BIGINT) END AS v_doc,
         CASE WHEN regexp_full_match(t_pos, '[+-]?[0-9]+') THEN TRY_CAST(t_pos AS BIGINT) END AS v_pos,
         CASE WHEN regexp_full_match(t_typeindex, '[+-]?[0-9]+') THEN TRY_CAST(t_typeindex AS BIGINT) END
           AS v_typeindex,
         CASE WHEN regexp_full_match(t_topic, '[+-]?[0-9]+') THEN TRY_CAST(t_topic AS INTEGER) END AS v_topic
  FROM fields
),
classified AS (
  SELECT file_id, line_no, line, accepted,
         v_doc AS doc, t_source AS source, v_pos AS pos, v_typeindex AS typeindex, t_type AS type,
         v_topic AS topic,
         CASE WHEN NOT has_header THEN 'no_header'
              WHEN len(f) <> 6 THEN 'field_count'
              WHEN list_contains(f, '') THEN 'empty_field'
              WHEN v_doc IS NULL OR v_pos IS NULL OR v_typeindex IS NULL OR v_topic IS NULL THEN 'bad_integer'
              WHEN n_topics IS NULL OR v_topic < 0 OR v_topic > n_topics - 1 THEN 'topic_out_of_range'
         END AS reason
  FROM typed
),
ingested AS (
  SELECT file_id, line_no, doc, source, pos, typeindex, type, topic
  FROM classified WHERE accepted AND reason IS NULL
),
quarantined AS (
  SELECT file_id, line_no, line, reason FROM classified WHERE accepted AND reason IS NOT NULL
),
loaded AS (
  SELECT DISTINCT ON (file_id, line_no) file_id, line_no, doc, source, pos, typeindex, type, topic
  FROM state_tokens
),
file_state AS (
  SELECT * FROM loaded
  UNION ALL
  SELECT * FROM ingested i
  WHERE NOT EXISTS (SELECT 1 FROM state_tokens t WHERE t.file_id = i.file_id)
),
positions AS (
  SELECT bundle_id, position, file_id FROM bundle_inputs
),
bundle_state AS (
  SELECT p.bundle_id, p.position, s.* FROM file_state s JOIN positions p USING (file_id)
)
"""


def with_file_state(select_sql: str) -> str:
    """A full statement: the file-state relations followed by ``select_sql``,
    which is either a ``SELECT`` or starts with ``, name AS (...)`` to add relations."""
    return "WITH " + FILE_STATE_CTES + select_sql

"""DuckDB SQL building blocks that state, independently of the Spark plans,
what the jobs compute over the four input tables (registered as views
``name_counts``, ``ref_names``, ``name_cells`` and ``name_entities``).

Each constant is a list of CTE definitions to splice after ``WITH``; the
per-job statements live beside each job.  Tests run them in DuckDB and
compare with the Spark result.
"""

# Lookup rows of the wide-column store: newest cf1 value per qualifier,
# usable when name and year are non-empty and the number has 8 bytes.
LOOKUP_ROWS_CTES = """
record_cells AS (
  SELECT row_key,
         arg_max(value, ts) FILTER (WHERE qualifier = 'name') AS name_b,
         arg_max(value, ts) FILTER (WHERE qualifier = 'year') AS year_b,
         arg_max(value, ts) FILTER (WHERE qualifier = 'refnumber') AS ref_b
  FROM name_cells WHERE family = 'cf1' GROUP BY row_key),
usable_cells AS (
  SELECT *, TRY_CAST('0x' || substr(hex(year_b), 1, 8) AS BIGINT) AS y,
            TRY_CAST('0x' || substr(hex(ref_b), 1, 16) AS UBIGINT) AS r
  FROM record_cells
  WHERE octet_length(name_b) > 0 AND octet_length(year_b) >= 4 AND octet_length(ref_b) >= 8),
lookup AS (
  SELECT row_key, name_b, decode(name_b) AS name,
         CAST(CASE WHEN y >= 2147483648 THEN y - 4294967296 ELSE y END AS INTEGER) AS year,
         CAST(CASE WHEN r >= 9223372036854775808 THEN CAST(r AS HUGEINT) - 18446744073709551616
                   ELSE r END AS BIGINT) AS ref,
         row_key = encode(decode(name_b) || '|' || CAST(CAST(CASE WHEN y >= 2147483648 THEN y - 4294967296
                                                                  ELSE y END AS INTEGER) AS VARCHAR)) AS key_agrees
  FROM usable_cells),
row_key_lookup AS (
  SELECT name, CAST(year AS BIGINT) AS year, ref FROM lookup WHERE key_agrees)
"""

# Per-state batches of 1000 rows in name, year, gender, number order.
BATCHES_CTES = """
batched AS (
  SELECT *, (pos - 1) // 1000 AS batch_id FROM (
    SELECT state, gender, year, name, number,
           row_number() OVER (PARTITION BY state ORDER BY name ASC NULLS FIRST, year ASC NULLS FIRST,
                                                           gender ASC NULLS FIRST, number ASC NULLS FIRST) AS pos
    FROM name_counts)),
last_rows AS (
  SELECT * FROM (
    SELECT *, max(pos) OVER (PARTITION BY state, batch_id, name, year) AS last_pos,
              count(*) OVER (PARTITION BY state, batch_id, name, year) AS n
    FROM batched) WHERE pos = last_pos)
"""

# Usable numbers of DistinctNames entities: rowNumber a JSON integer.
ENTITY_NUMBERS_CTES = """
entity_numbers AS (
  SELECT key, TRY_CAST(json_extract_string(properties, '$.rowNumber') AS BIGINT) AS row_number
  FROM name_entities
  WHERE kind = 'DistinctNames' AND json_type(properties, '$.rowNumber') IN ('BIGINT', 'UBIGINT'))
"""

# Entities with typed properties.
FLAT_ENTITIES_CTES = """
flat_entities AS (
  SELECT kind, key, unindexed,
    CASE WHEN json_type(properties, '$.name') = 'VARCHAR' THEN json_extract_string(properties, '$.name') END AS name,
    CASE WHEN json_type(properties, '$.year') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(properties, '$.year') AS BIGINT) END AS year,
    CASE WHEN json_type(properties, '$.rowNumber') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(properties, '$.rowNumber') AS BIGINT) END AS row_number,
    CASE WHEN json_type(properties, '$.rowNumber') IS NULL THEN 'absent'
         WHEN json_type(properties, '$.rowNumber') = 'NULL' THEN 'null'
         WHEN json_type(properties, '$.rowNumber') IN ('BIGINT', 'UBIGINT') THEN 'integer'
         ELSE 'other' END AS row_number_state,
    CAST(len(json_keys(properties)) AS INTEGER) AS n_properties,
    CAST(len(unindexed) AS INTEGER) AS n_unindexed
  FROM name_entities)
"""

# Winning load row per key: greatest src_file, then greatest row_number.
LOAD_WINNERS_CTES = """
load_winners AS (
  SELECT name, year, name || '|' || CAST(year AS VARCHAR) AS key, row_number, src_file FROM (
    SELECT *, row_number() OVER (PARTITION BY name, year
                                 ORDER BY src_file DESC, row_number DESC NULLS LAST) AS rk
    FROM ref_names) WHERE rk = 1)
"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts) + "\n"

"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each statement reads the input tables registered as views under their names
(``sheet_rows``, ``csv_exports``, ``source_archives``) and is written
directly from the job's definition (global ranks by a window over the whole
table, parents by correlated subquery), without the distributed techniques
the Spark jobs use. The tests run both and compare the results.
"""

from __future__ import annotations

# Header names with a column name of their own; other names are lower-cased
# with spaces as underscores.
_HEADER_NAMES = """
    list_transform(cells[1:18], lambda x: CASE x
        WHEN 'Software P/N' THEN 'software_pn'
        WHEN 'Préf' THEN 'prefix'
        WHEN 'Number' THEN 'number'
        WHEN 'Based On' THEN 'based_on'
        WHEN 'Creation Date' THEN 'creation_date'
        WHEN 'Archive Date' THEN 'archive_date'
        WHEN 'Study Number' THEN 'study_number'
        WHEN 'Expedition Date' THEN 'expedition_date'
        ELSE lower(replace(x, ' ', '_')) END)
"""

# Registry fields in output order.
_FIELDS = [
    "software_pn",
    "version",
    "prefix",
    "number",
    "target",
    "based_on",
    "creation_date",
    "author",
    "comments",
    "archive_date",
    "study_number",
    "expedition_date",
    "status",
    "platform",
    "language",
    "checksum",
    "supplier_code",
    "change_request",
    "validated_by",
    "remarks",
]
_PASS_THROUGH = _FIELDS[4:]

_FIELD_CELLS = ",\n        ".join(
    f"nullif(d.cells[1:18][list_position(h.names, '{name}')], '') AS {name}" for name in _FIELDS
)

# First-sheet data rows with named fields (header on row 5, 18 columns).
SHEET_TABLE_CTE = f"""
header AS (
    SELECT file, {_HEADER_NAMES} AS names
    FROM sheet_rows WHERE sheet_no = 0 AND row_no = 5
),
sheet_table AS (
    SELECT d.file, d.row_no, regexp_extract(d.file, '([^/]+)/[^/]*$', 1) AS kind,
        {_FIELD_CELLS}
    FROM sheet_rows d JOIN header h ON d.file = h.file
    WHERE d.sheet_no = 0 AND d.row_no > 5
)"""

_PASS = ", ".join(_PASS_THROUGH)

# All kinds in one table with a common reference, then filtered, numbered and sorted.
REGISTRY_CTE = f"""{SHEET_TABLE_CTE},
unioned AS (
    SELECT CAST(CASE kind WHEN 'coded' THEN 0 WHEN 'ct_coded' THEN 1 WHEN 'study' THEN 2 END AS INTEGER)
            AS source_rank,
        file, row_no, kind,
        CASE WHEN kind = 'study'
                THEN CAST(CAST(prefix AS BIGINT) * 1000000 + CAST(number AS BIGINT) AS VARCHAR)
            WHEN software_pn IS NULL THEN NULL
            WHEN version IS NOT NULL THEN software_pn || '-' || version
            ELSE software_pn END AS reference,
        {_PASS}
    FROM sheet_table
),
kept AS (
    SELECT * FROM unioned WHERE regexp_matches(target, 'SD CT')
),
numbered AS (
    SELECT *, row_number() OVER (ORDER BY source_rank, file, row_no) - 1 AS id FROM kept
),
registry AS (
    SELECT *, row_number() OVER (ORDER BY creation_date DESC NULLS LAST, id) - 1 AS pos FROM numbered
)"""

SHEET_TABLE_SQL = f"""WITH {SHEET_TABLE_CTE}
SELECT file, row_no, kind, {", ".join(_FIELDS)} FROM sheet_table"""

UNION_REGISTRIES_SQL = f"""WITH {REGISTRY_CTE}
SELECT source_rank, file, row_no, kind, reference, {_PASS} FROM unioned"""

DROP_KEY_PARTS_SQL = f"""WITH {REGISTRY_CTE}
SELECT file, row_no, kind, reference, {_PASS} FROM unioned"""

CODED_REFERENCE_SQL = f"""WITH {REGISTRY_CTE}
SELECT file, row_no, reference FROM unioned WHERE kind IN ('coded', 'ct_coded')"""

STUDY_REFERENCE_SQL = f"""WITH {REGISTRY_CTE}
SELECT file, row_no, reference FROM unioned WHERE kind = 'study'"""

TARGET_FILTER_SQL = f"""WITH {REGISTRY_CTE}
SELECT file, row_no, kind, reference, target FROM kept"""

ROW_ID_SQL = f"""WITH {REGISTRY_CTE}
SELECT file, row_no, id FROM numbered"""

RECENCY_SORT_SQL = f"""WITH {REGISTRY_CTE}
SELECT id, pos, creation_date FROM registry"""

# Serial day numbers: the whole text a decimal number, else 0.
_SERIAL = (
    "COALESCE(CASE WHEN regexp_full_match(creation_date, "
    "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(creation_date AS DOUBLE) END, 0.0)"
)

PARSE_SERIAL_SQL = f"""WITH {REGISTRY_CTE}
SELECT id, creation_date, {_SERIAL} AS serial FROM numbered"""

RECENCY_SORT_NUMERIC_SQL = f"""WITH {REGISTRY_CTE},
serials AS (SELECT id, creation_date, {_SERIAL} AS serial FROM numbered)
SELECT id,
    row_number() OVER (ORDER BY creation_date IS NULL, serial DESC, id) - 1 AS pos,
    serial
FROM serials"""

CHAIN_TIPS_SQL = f"""WITH {REGISTRY_CTE}
SELECT r.pos, r.id, r.reference FROM registry r
WHERE r.reference IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM registry o WHERE o.pos < r.pos AND o.based_on = r.reference)"""

PARENT_LINKS_SQL = f"""WITH {REGISTRY_CTE}
SELECT r.pos,
    (SELECT min(o.pos) FROM registry o WHERE o.pos <> r.pos AND o.reference = r.based_on) AS parent_pos
FROM registry r WHERE r.reference IS NOT NULL"""

CHILDREN_BY_PARENT_SQL = f"""WITH {REGISTRY_CTE}
SELECT based_on, list(reference ORDER BY pos) AS "references" FROM registry GROUP BY based_on"""

DUPLICATE_REFERENCES_SQL = f"""WITH {REGISTRY_CTE}
SELECT reference, count(*) AS row_count,
    count(DISTINCT struct_pack(based_on, creation_date, target, author, comments)) AS variants,
    min(pos) AS parent_pos
FROM registry WHERE reference IS NOT NULL
GROUP BY reference HAVING count(*) >= 2"""

LATEST_VERSION_PER_PRODUCT_SQL = f"""WITH {REGISTRY_CTE}
SELECT r.kind, s.software_pn,
    arg_min(r.reference, r.pos) AS latest_reference,
    arg_min(r.creation_date, r.pos) AS latest_date,
    count(*) AS versions
FROM registry r JOIN sheet_table s ON r.file = s.file AND r.row_no = s.row_no
WHERE r.kind IN ('coded', 'ct_coded') AND s.software_pn IS NOT NULL
GROUP BY r.kind, s.software_pn"""

# Parent links, tips, and each tip's walk to its root (a recursive query, one
# level per step, that remembers the rows seen so a cycle ends the walk).
LINEAGE_CTE = f"""{REGISTRY_CTE},
edges AS (
    SELECT r.pos,
        (SELECT min(o.pos) FROM registry o WHERE o.pos <> r.pos AND o.reference = r.based_on) AS parent_pos
    FROM registry r WHERE r.reference IS NOT NULL
),
tips AS (
    SELECT r.pos FROM registry r
    WHERE r.reference IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM registry o WHERE o.pos < r.pos AND o.based_on = r.reference)
),
walk(tip_pos, pos, hop, seen) AS (
    SELECT pos, pos, CAST(0 AS BIGINT), [pos] FROM tips
    UNION ALL
    SELECT w.tip_pos, e.parent_pos, w.hop + 1, list_append(w.seen, e.parent_pos)
    FROM walk w JOIN edges e ON e.pos = w.pos
    WHERE e.parent_pos IS NOT NULL AND NOT list_contains(w.seen, e.parent_pos)
),
looping AS (
    SELECT DISTINCT w.tip_pos FROM walk w JOIN edges e ON e.pos = w.pos
    WHERE e.parent_pos IS NOT NULL AND list_contains(w.seen, e.parent_pos)
),
good_walk AS (
    SELECT tip_pos, pos, hop FROM walk WHERE tip_pos NOT IN (SELECT tip_pos FROM looping)
),
per_tip AS (
    SELECT tip_pos, max(hop) AS top FROM good_walk GROUP BY tip_pos HAVING max(hop) + 1 >= 2
),
root_first AS (
    SELECT w.tip_pos, p.top - w.hop AS step, w.pos, rr.reference AS root
    FROM good_walk w
    JOIN per_tip p ON p.tip_pos = w.tip_pos
    JOIN good_walk wr ON wr.tip_pos = p.tip_pos AND wr.hop = p.top
    JOIN registry rr ON rr.pos = wr.pos
),
numbers AS (
    SELECT tip_pos, row_number() OVER (ORDER BY tip_pos) AS chain_no FROM per_tip
),
chains AS (
    SELECT n.chain_no, f.step, f.root, coalesce(f.root, '') || '_' || CAST(n.chain_no AS VARCHAR) AS chain_label,
        r.pos, r.id, r.reference, r.based_on, r.creation_date, r.author, r.comments, r.target
    FROM root_first f JOIN numbers n ON n.tip_pos = f.tip_pos JOIN registry r ON r.pos = f.pos
)"""

ANCESTOR_WALK_SQL = f"""WITH RECURSIVE {LINEAGE_CTE}
SELECT tip_pos, pos, hop FROM good_walk"""

ROOT_FIRST_CHAINS_SQL = f"""WITH RECURSIVE {LINEAGE_CTE}
SELECT tip_pos, step, pos, root FROM root_first"""

CHAIN_NUMBERS_SQL = f"""WITH RECURSIVE {LINEAGE_CTE}
SELECT tip_pos, chain_no FROM numbers"""

CHAIN_LABEL_SQL = f"""WITH RECURSIVE {LINEAGE_CTE}
SELECT DISTINCT chain_no, root, chain_label FROM chains"""

PREPARE_LINEAGE_SQL = f"""WITH RECURSIVE {LINEAGE_CTE}
SELECT chain_no, step, root, chain_label, pos, id, reference, based_on, creation_date, author, comments, target
FROM chains"""

DISTINCT_ROOTS_SQL = f"""WITH RECURSIVE {LINEAGE_CTE}
SELECT root, min(chain_no) AS first_chain_no FROM chains GROUP BY root"""

LINEAGE_DEPTH_HISTOGRAM_SQL = f"""WITH RECURSIVE {LINEAGE_CTE},
lengths AS (SELECT chain_no, count(*) AS length FROM chains GROUP BY chain_no)
SELECT length, count(*) AS chains FROM lengths GROUP BY length"""

# Rows with a null reference, and rows whose parent path revisits a row.
LINEAGE_REJECTS_SQL = f"""WITH RECURSIVE {LINEAGE_CTE},
all_walk(start, pos, seen) AS (
    SELECT pos, pos, [pos] FROM edges
    UNION ALL
    SELECT a.start, e.parent_pos, list_append(a.seen, e.parent_pos)
    FROM all_walk a JOIN edges e ON e.pos = a.pos
    WHERE e.parent_pos IS NOT NULL AND NOT list_contains(a.seen, e.parent_pos)
),
cyclic AS (
    SELECT DISTINCT a.start AS pos FROM all_walk a JOIN edges e ON e.pos = a.pos
    WHERE e.parent_pos IS NOT NULL AND list_contains(a.seen, e.parent_pos)
)
SELECT id, pos, reference, 'null_reference' AS reason FROM registry WHERE reference IS NULL
UNION ALL
SELECT r.id, r.pos, r.reference, 'cycle' AS reason FROM registry r JOIN cyclic c ON c.pos = r.pos"""

# Versions each family commits (first occurrence of a reference in chain and
# step order) with their commit metadata defaults.
COMMITTED_CTE = f"""{LINEAGE_CTE},
ranked AS (
    SELECT c.*, row_number() OVER (PARTITION BY root, reference ORDER BY chain_no, step) AS rn FROM chains c
),
newv AS (SELECT * FROM ranked WHERE rn = 1),
first_chain AS (SELECT root, min(chain_no) AS first_no FROM chains GROUP BY root),
defaults AS (
    SELECT n.root, n.reference, n.chain_no, n.step, n.pos, n.creation_date,
        coalesce(n.creation_date, '') AS date_text,
        coalesce(n.author, 'no_author_found') AS author_name,
        coalesce(n.comments, CASE WHEN n.chain_no = f.first_no THEN 'no_comment_found'
            ELSE 'no_comments_found' END) AS comment,
        n.chain_no = f.first_no AS on_first
    FROM newv n JOIN first_chain f ON f.root = n.root
)"""

_EMAIL = (
    "CASE WHEN on_first THEN lower(replace(author_name, ' ', '')) "
    "ELSE replace(author_name, ' ', '') END || '@example.com'"
)

NEW_VERSIONS_SQL = f"""WITH RECURSIVE {COMMITTED_CTE}
SELECT root, chain_no, step, reference, pos FROM newv"""

COMMIT_DEFAULTS_SQL = f"""WITH RECURSIVE {COMMITTED_CTE}
SELECT root, reference, chain_no, date_text, author_name, comment FROM defaults"""

COMMIT_MESSAGE_SQL = f"""WITH RECURSIVE {COMMITTED_CTE}
SELECT root, reference, '[' || reference || '] ' || comment AS message FROM defaults"""

AUTHOR_EMAIL_SQL = f"""WITH RECURSIVE {COMMITTED_CTE}
SELECT root, reference, {_EMAIL} AS author_email FROM defaults"""

COMMIT_DEFAULTS_NORMALIZED_SQL = f"""WITH RECURSIVE {COMMITTED_CTE}
SELECT root, reference, coalesce(comments, 'no_comment_found') AS comment,
    lower(replace(author_name, ' ', '')) || '@example.com' AS author_email
FROM defaults JOIN newv USING (root, reference)"""

# Commit time: the serial truncated toward zero, minus 25569 days, in seconds;
# infinite, NaN and out-of-range serials count as 0.
_COMMIT_TIME = (
    f"(CAST(trunc(CASE WHEN isfinite({_SERIAL}) AND abs({_SERIAL}) < 106751991141731 "
    f"THEN {_SERIAL} ELSE 0.0 END) AS BIGINT) - 25569) * 86400"
)

INITIAL_COMMIT_SQL = f"""WITH RECURSIVE {COMMITTED_CTE}
SELECT root, CAST(0 AS BIGINT) AS seq, CAST(NULL AS BIGINT) AS parent_seq, 'First init' AS message,
    author_name, {_EMAIL} AS author_email, {_COMMIT_TIME} AS commit_time
FROM defaults WHERE on_first AND step = 0"""

ARCHIVE_CATALOG_SQL = """SELECT path, length, modification_time FROM source_archives
WHERE contains(lower(path), '.zip')"""

ORACLE_SQL: dict[str, str] = {
    "sheet_table": SHEET_TABLE_SQL,
    "union_registries": UNION_REGISTRIES_SQL,
    "drop_key_parts": DROP_KEY_PARTS_SQL,
    "coded_reference": CODED_REFERENCE_SQL,
    "study_reference": STUDY_REFERENCE_SQL,
    "target_filter": TARGET_FILTER_SQL,
    "row_id": ROW_ID_SQL,
    "recency_sort": RECENCY_SORT_SQL,
    "parse_serial": PARSE_SERIAL_SQL,
    "recency_sort_numeric": RECENCY_SORT_NUMERIC_SQL,
    "chain_tips": CHAIN_TIPS_SQL,
    "parent_links": PARENT_LINKS_SQL,
    "children_by_parent": CHILDREN_BY_PARENT_SQL,
    "duplicate_references": DUPLICATE_REFERENCES_SQL,
    "latest_version_per_product": LATEST_VERSION_PER_PRODUCT_SQL,
    "archive_catalog": ARCHIVE_CATALOG_SQL,
    "ancestor_walk": ANCESTOR_WALK_SQL,
    "root_first_chains": ROOT_FIRST_CHAINS_SQL,
    "chain_numbers": CHAIN_NUMBERS_SQL,
    "chain_label": CHAIN_LABEL_SQL,
    "prepare_lineage": PREPARE_LINEAGE_SQL,
    "distinct_roots": DISTINCT_ROOTS_SQL,
    "lineage_depth_histogram": LINEAGE_DEPTH_HISTOGRAM_SQL,
    "new_versions": NEW_VERSIONS_SQL,
    "commit_defaults": COMMIT_DEFAULTS_SQL,
    "commit_message": COMMIT_MESSAGE_SQL,
    "author_email": AUTHOR_EMAIL_SQL,
    "initial_commit": INITIAL_COMMIT_SQL,
    "commit_defaults_normalized": COMMIT_DEFAULTS_NORMALIZED_SQL,
    "lineage_rejects": LINEAGE_REJECTS_SQL,
}

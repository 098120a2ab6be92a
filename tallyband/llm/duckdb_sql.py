"""Independent DuckDB SQL reference implementations of the corpus queries that have an exact expected result."""

EMBEDDING_NEAR_DEDUP = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.93 END
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""

LINE_DEDUP = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1) - 1 AS place
    FROM documents WHERE text <> ''
), windows AS (
    SELECT doc_id, place, line || chr(10) || lead(line) OVER own || chr(10) || lead(line, 2) OVER own AS passage
    FROM lines WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), later AS (
    SELECT doc_id, place FROM windows WHERE regexp_matches(passage, '[^ \t-\r]')
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest([place, place + 1, place + 2]) AS place, true AS goes FROM later
), edited AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') AS text,
        count(*) AS n_lines, list(place ORDER BY place) FILTER (goes) AS removed
    FROM lines LEFT JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, coalesce(edited.text, documents.text) AS text, coalesce(n_lines, 0)::INT AS n_lines,
    coalesce(removed, [])::INT[] AS removed_lines
FROM documents LEFT JOIN edited USING (doc_id)
"""


def _shrinkage_sql(level: str, parent_cte: str) -> str:
    """Build the CTEs that compute each page's posterior at ``level``, shrunk toward the one in ``parent_cte``."""
    return f"""
{level}_counts AS (
    SELECT {level}, count(bad) AS n, count_if(bad) AS k, any_value(share) AS m FROM {parent_cte}
    WHERE bad IS NOT NULL GROUP BY {level}
), {level}_scatter AS (
    SELECT sum((k - n * m) ** 2 - n * m * (1 - m)) AS excess, sum(n * (n - 1) * m * (1 - m)) AS room FROM {level}_counts
), {level}_prior AS (
    SELECT CASE WHEN coalesce(room, 0) = 0 THEN 2 WHEN excess <= 0 THEN 1000
        ELSE least(greatest(room / excess - 1, 2), 1000) END FROM {level}_scatter
), by_{level} AS (
    SELECT p.* EXCLUDE (share, weight), (FROM {level}_prior) + coalesce(n, 0) AS weight,
        ((FROM {level}_prior) * p.share + coalesce(k, 0)) / ((FROM {level}_prior) + coalesce(n, 0)) AS share
    FROM {parent_cte} p LEFT JOIN {level}_counts USING ({level})
)"""


# Assumes plain ASCII hostnames with a single-label public suffix.
URL_FILTER = rf"""
WITH parsed AS (
    SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), labelled AS (
    SELECT parsed.*, regexp_extract(host, '[^.]*$') AS suffix, regexp_extract(host, '([^.]*\.)?[^.]*$') AS domain,
        greatest(quality = 0, toxic = 1) AS bad
    FROM parsed LEFT JOIN labels ON doc_id = try_cast(regexp_extract(path, '/(\d+)(\.html|/)?$', 1) AS BIGINT)
), overall AS (
    SELECT *, count(bad) OVER () + 2 AS weight, (coalesce(count_if(bad) OVER (), 0) + 1) / weight AS share FROM labelled
), {_shrinkage_sql("suffix", "overall")}, {_shrinkage_sql("domain", "by_suffix")}, {_shrinkage_sql("host", "by_domain")},
rules(ruled, parent, start) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), bounded AS (
    SELECT *, 1.6448536269514722e0 AS z,
        (share * weight + z * z / 2 - z * sqrt(weight * share * (1 - share) + z * z / 4)) / (weight + z * z) AS bound
    FROM by_host
)
SELECT page_id, host, path, parent || start AS rule, coalesce(ruled, if(bound > 0.5, 'block', 'allow')) AS verdict,
    share AS bad_share, bound AS bad_share_bound
FROM bounded LEFT JOIN rules ON ends_with('.' || host, '.' || parent) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(parent || start) DESC) = 1
"""

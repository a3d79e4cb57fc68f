"""Reference SQL of the track-file jobs in :mod:`tracksmith.jobs.tracks`."""

from __future__ import annotations

from tracksmith.jobs.sql_views import with_

# Track lines parsed into tracks: trimmed, split on runs of blanks, empty and
# malformed lines dropped, repeated id lists of a (run, event) kept once.
PARSED_TRACKS = r"""lines AS (
    SELECT run, event_id, line_no, any_value(line) AS line FROM track_lines GROUP BY run, event_id, line_no
),
tokens AS (
    SELECT run, event_id, line_no, string_split_regex(trim(line), '[ ]+') AS toks
    FROM lines WHERE trim(line) <> ''
),
good AS (
    SELECT run, event_id, line_no, list_transform(toks, lambda t: TRY_CAST(t AS BIGINT)) AS hit_ids
    FROM tokens
    WHERE list_bool_and(list_transform(toks, lambda t: regexp_full_match(t, '[+-]?[0-9]+')
                                                       AND TRY_CAST(t AS BIGINT) IS NOT NULL))
),
parsed AS (
    SELECT run, event_id, row_number() OVER (PARTITION BY run, event_id ORDER BY line_no) - 1 AS track_id, hit_ids
    FROM (SELECT run, event_id, hit_ids, min(line_no) AS line_no FROM good GROUP BY run, event_id, hit_ids)
)"""

PARSE_TRACK_LINES_SQL = with_(PARSED_TRACKS) + "SELECT * FROM parsed"

TRACK_LENGTHS_SQL = with_(PARSED_TRACKS) + """
SELECT run, event_id, track_id, CAST(len(hit_ids) AS INTEGER) AS n_hits FROM parsed
"""

COUNT_TRACKS_SQL = with_(PARSED_TRACKS) + """,
events AS (SELECT event_id FROM hits UNION SELECT event_id FROM track_lines),
runs AS (SELECT DISTINCT run FROM track_lines),
n AS (SELECT run, event_id, count(*) AS n_tracks FROM parsed GROUP BY ALL)
SELECT runs.run, events.event_id, coalesce(n.n_tracks, 0) AS n_tracks
FROM runs, events LEFT JOIN n ON n.run = runs.run AND n.event_id = events.event_id
"""

FLATTEN_TRACKS_SQL = with_(PARSED_TRACKS) + """,
t AS (
    SELECT event_id, hit_ids, row_number() OVER w AS new_id,
           coalesce(sum(len(hit_ids)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
    FROM parsed WHERE run = 'candidate'
    WINDOW w AS (PARTITION BY event_id ORDER BY track_id)
),
x AS (SELECT event_id, new_id, off, unnest(hit_ids) AS hit_id, unnest(range(len(hit_ids))) AS i FROM t)
SELECT event_id, CAST(off + i AS INTEGER) AS pos, CAST(hit_id AS INTEGER) AS hit_id,
       CAST(new_id AS INTEGER) AS track_id
FROM x
"""

NEST_RESPONSE_SQL = with_(PARSED_TRACKS) + """
SELECT event_id, track_id + 1 AS track_id, hit_ids FROM parsed WHERE run = 'candidate'
"""

WRITE_TRACKS_CSV_SQL = with_(PARSED_TRACKS) + """
SELECT event_id, track_id, '[' || array_to_string(hit_ids, ', ') || ']' AS hit_list
FROM parsed WHERE run = 'candidate'
"""

WRITE_TRACKS_TEXT_SQL = with_(PARSED_TRACKS) + """
SELECT event_id, track_id + 1 AS line_no, array_to_string(hit_ids, ' ') AS line
FROM parsed WHERE run = 'candidate'
"""

DIFF_TRACKS_SQL = with_(PARSED_TRACKS) + """,
c AS (
    SELECT event_id, list_sort(list_distinct(hit_ids)) AS ids,
           count(*) FILTER (WHERE run = 'baseline') AS l, count(*) FILTER (WHERE run = 'candidate') AS r
    FROM parsed WHERE run IN ('baseline', 'candidate')
    GROUP BY event_id, list_sort(list_distinct(hit_ids))
)
SELECT event_id, CASE WHEN l > r THEN 'baseline_only' ELSE 'candidate_only' END AS side, ids AS hit_ids,
       abs(l - r) AS copies
FROM c WHERE l <> r
"""

MERGE_EVENT_TRACKS_SQL = with_(PARSED_TRACKS) + """
SELECT event_id, track_id, hit_ids, 'candidate' AS source FROM parsed WHERE run = 'candidate'
UNION ALL
SELECT event_id, track_id, hit_ids, 'baseline' FROM parsed
WHERE run = 'baseline' AND event_id NOT IN (SELECT event_id FROM parsed WHERE run = 'candidate')
"""

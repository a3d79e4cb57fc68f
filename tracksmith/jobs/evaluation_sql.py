"""Reference SQL of the evaluation jobs in :mod:`tracksmith.jobs.evaluation`."""

from __future__ import annotations

from tracksmith.jobs.graph_sql import CANDIDATES
from tracksmith.jobs.sql_views import FOUNDATION, GROUPS, PARTICLES_MERGED, STAND_IN_SCORES, TARGETS, TRUE_EDGES, with_
from tracksmith.jobs.tracks_sql import PARSED_TRACKS

# Particle pt bins in MeV: [1000, 2000), [2000, 5000), ..., [50000, inf).
PT_BIN = """CASE WHEN {pt} >= 50000 THEN 50000 WHEN {pt} >= 20000 THEN 20000 WHEN {pt} >= 10000 THEN 10000
     WHEN {pt} >= 5000 THEN 5000 WHEN {pt} >= 2000 THEN 2000 WHEN {pt} >= 1000 THEN 1000 END"""
PT_HI = """CASE {lo} WHEN 1000 THEN 2000 WHEN 2000 THEN 5000 WHEN 5000 THEN 10000 WHEN 10000 THEN 20000
     WHEN 20000 THEN 50000 END"""

# True edges of target particles, one per (particle, unordered pair), with
# the src of the particle's true edge and the particle's pt and eta.
_TARGET_PAIRS = """target_pairs AS (
    SELECT e.event_id, e.particle_id, least(e.src, e.dst) AS hit_lo, greatest(e.src, e.dst) AS hit_hi,
           min(e.src) AS src, any_value(t.pt) AS pt, any_value(t.eta_particle) AS eta_particle
    FROM true_edges e JOIN targets t ON t.event_id = e.event_id AND t.particle_id = e.particle_id
    GROUP BY ALL
)"""

_TRUTH = [*CANDIDATES, TARGETS, GROUPS, TRUE_EDGES, _TARGET_PAIRS]

_CAND_PAIRS = """cand AS (SELECT DISTINCT event_id, least(src, dst) AS hit_lo, greatest(src, dst) AS hit_hi FROM doublets),
found AS (
    SELECT t.*, c.event_id IS NOT NULL AS found
    FROM target_pairs t LEFT JOIN cand c ON c.event_id = t.event_id AND c.hit_lo = t.hit_lo AND c.hit_hi = t.hit_hi
)"""

CONSTRUCTION_EFFICIENCY_SQL = with_(*_TRUTH, _CAND_PAIRS) + f""",
binned AS (SELECT *, CAST({PT_BIN.format(pt="pt")} AS DOUBLE) AS pt_lo FROM found)
SELECT pt_lo, CAST({PT_HI.format(lo="pt_lo")} AS DOUBLE) AS pt_hi, count(*) AS n_true,
       count(*) FILTER (WHERE found) AS n_found, count(*) FILTER (WHERE found) / count(*) AS efficiency
FROM binned WHERE pt_lo IS NOT NULL GROUP BY pt_lo
UNION ALL
SELECT NULL, NULL, count(*), count(*) FILTER (WHERE found), count(*) FILTER (WHERE found) / count(*)
FROM binned WHERE pt_lo IS NOT NULL
"""

CONSTRUCTION_EFFICIENCY_ETA_SQL = with_(*_TRUTH, _CAND_PAIRS) + """
SELECT floor(eta_particle / 0.5) * 0.5 AS eta_lo, count(*) AS n_true, count(*) FILTER (WHERE found) AS n_found,
       count(*) FILTER (WHERE found) / count(*) AS efficiency
FROM found WHERE eta_particle IS NOT NULL
GROUP BY ALL
"""

_PASSED = """passed AS (
    SELECT DISTINCT event_id, least(src, dst) AS hit_lo, greatest(src, dst) AS hit_hi
    FROM scores WHERE score > {cut} AND NOT isnan(score)
),
found_cut AS (
    SELECT t.*, p.event_id IS NOT NULL AS found
    FROM target_pairs t
    LEFT JOIN passed p ON p.event_id = t.event_id AND p.hit_lo = t.hit_lo AND p.hit_hi = t.hit_hi
)"""

EFFICIENCY_RZ_SQL = with_(*_TRUTH, STAND_IN_SCORES, _PASSED.format(cut=0.01)) + """
SELECT CAST(floor(n.r / 100) AS BIGINT) AS r_bin, CAST(floor(n.z / 250) AS BIGINT) AS z_bin,
       count(*) AS n_true, count(*) FILTER (WHERE found) AS n_found,
       count(*) FILTER (WHERE found) / count(*) AS efficiency
FROM found_cut f JOIN nodes n ON n.event_id = f.event_id AND n.hit_id = f.src
GROUP BY ALL
"""

_TRUE_PAIRS = """true_pairs AS (
    SELECT DISTINCT event_id, least(src, dst) AS hit_lo, greatest(src, dst) AS hit_hi FROM true_edges
)"""

PURITY_RZ_SQL = with_(*CANDIDATES, GROUPS, TRUE_EDGES, STAND_IN_SCORES, _TRUE_PAIRS) + """,
k AS (
    SELECT s.event_id, s.src, EXISTS (SELECT 1 FROM true_pairs t WHERE t.event_id = s.event_id
                                      AND t.hit_lo = least(s.src, s.dst) AND t.hit_hi = greatest(s.src, s.dst)) AS is_true
    FROM scores s WHERE s.score > 0.01 AND NOT isnan(s.score)
)
SELECT CAST(floor(n.r / 100) AS BIGINT) AS r_bin, CAST(floor(n.z / 250) AS BIGINT) AS z_bin,
       count(*) AS n_kept, count(*) FILTER (WHERE is_true) AS n_true,
       count(*) FILTER (WHERE is_true) / count(*) AS purity
FROM k JOIN nodes n ON n.event_id = k.event_id AND n.hit_id = k.src
GROUP BY ALL
"""

MULTI_CUT_EFFICIENCY_SQL = with_(*_TRUTH, STAND_IN_SCORES) + f""",
cuts AS (SELECT unnest([0.01, 0.02, 0.03, 0.04]) AS cut),
fc AS (
    SELECT c.cut, t.*, EXISTS (SELECT 1 FROM scores s WHERE s.event_id = t.event_id
                                 AND least(s.src, s.dst) = t.hit_lo AND greatest(s.src, s.dst) = t.hit_hi
                                 AND s.score > c.cut AND NOT isnan(s.score)) AS found
    FROM target_pairs t, cuts c
),
binned AS (SELECT *, CAST({PT_BIN.format(pt="pt")} AS DOUBLE) AS pt_lo FROM fc)
SELECT CAST(cut AS DOUBLE) AS cut, pt_lo, CAST({PT_HI.format(lo="pt_lo")} AS DOUBLE) AS pt_hi, count(*) AS n_true,
       count(*) FILTER (WHERE found) AS n_found, count(*) FILTER (WHERE found) / count(*) AS efficiency
FROM binned WHERE pt_lo IS NOT NULL
GROUP BY cut, pt_lo
"""

ROC_CURVE_SQL = with_(*CANDIDATES, GROUPS, TRUE_EDGES, STAND_IN_SCORES, _TRUE_PAIRS) + """,
s AS (
    SELECT least(floor(score * 40), 39) AS b,
           EXISTS (SELECT 1 FROM true_pairs t WHERE t.event_id = scores.event_id
                   AND t.hit_lo = least(src, dst) AND t.hit_hi = greatest(src, dst)) AS is_true
    FROM scores WHERE score IS NOT NULL AND NOT isnan(score)
),
tot AS (SELECT count(*) FILTER (WHERE is_true) AS nt, count(*) FILTER (WHERE NOT is_true) AS nf FROM s),
pts AS (
    SELECT g.b / 40.0 AS threshold,
           CASE WHEN tot.nt > 0 THEN (SELECT count(*) FROM s WHERE s.is_true AND s.b >= g.b) / tot.nt END AS tpr,
           CASE WHEN tot.nf > 0 THEN (SELECT count(*) FROM s WHERE NOT s.is_true AND s.b >= g.b) / tot.nf END AS fpr
    FROM range(0, 41) g(b), tot
),
area AS (
    SELECT sum(seg) AS auc, count(*) FILTER (WHERE fpr IS NULL) AS n_null FROM (
        SELECT fpr, (fpr - lag(fpr) OVER (ORDER BY fpr, tpr)) * (tpr + lag(tpr) OVER (ORDER BY fpr, tpr)) / 2 AS seg
        FROM pts)
)
SELECT threshold, tpr, fpr, CASE WHEN area.n_null = 0 THEN coalesce(area.auc, 0) END AS auc FROM pts, area
"""

# Matching of parsed tracks to particles by shared hits.
_MATCHES = PARSED_TRACKS + """,
th AS (SELECT DISTINCT run, event_id, track_id, unnest(hit_ids) AS hit_id FROM parsed),
tsize AS (SELECT run, event_id, track_id, count(*) AS tsize FROM th GROUP BY ALL),
shared AS (
    SELECT th.run, th.event_id, th.track_id, a.particle_id, count(*) AS shared
    FROM th JOIN attributions a ON a.event_id = th.event_id AND a.hit_id = th.hit_id AND a.particle_id <> 0
    GROUP BY ALL
),
matches AS (
    SELECT s.run, s.event_id, s.track_id, s.particle_id
    FROM shared s JOIN tsize USING (run, event_id, track_id)
    JOIN nhits n ON n.event_id = s.event_id AND n.particle_id = s.particle_id
    WHERE s.shared > 0.5 * tsize.tsize AND s.shared > 0.5 * n.nhits
),
target_matches AS (
    SELECT m.* FROM matches m JOIN targets t ON t.event_id = m.event_id AND t.particle_id = m.particle_id
)"""

MATCH_TRACKS_SQL = with_(*FOUNDATION, TARGETS, _MATCHES) + """
SELECT r.run, r.n_tracks, coalesce(mt.n, 0) AS n_matched_tracks,
       1 - coalesce(mt.n, 0) / r.n_tracks AS fake_rate,
       (SELECT count(*) FROM targets) AS n_targets, coalesce(tm.n, 0) AS n_matched_targets,
       CASE WHEN (SELECT count(*) FROM targets) > 0
            THEN coalesce(tm.n, 0) / (SELECT count(*) FROM targets) END AS efficiency,
       CASE WHEN coalesce(tm.n, 0) > 0 THEN (tm.pairs - tm.n) / tm.n END AS duplicate_rate
FROM (SELECT run, count(*) AS n_tracks FROM parsed GROUP BY run) r
LEFT JOIN (SELECT run, count(DISTINCT (event_id, track_id)) AS n FROM matches GROUP BY run) mt USING (run)
LEFT JOIN (SELECT run, count(DISTINCT (event_id, particle_id)) AS n, count(*) AS pairs
           FROM target_matches GROUP BY run) tm USING (run)
"""

TRACK_EFFICIENCY_BY_PT_SQL = with_(*FOUNDATION, TARGETS, _MATCHES) + f""",
tb AS (SELECT event_id, particle_id, CAST({PT_BIN.format(pt="pt")} AS DOUBLE) AS pt_lo FROM targets),
runs AS (SELECT DISTINCT run FROM parsed)
SELECT runs.run, tb.pt_lo, CAST({PT_HI.format(lo="tb.pt_lo")} AS DOUBLE) AS pt_hi, count(*) AS n_targets,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM target_matches m WHERE m.run = runs.run
                                      AND m.event_id = tb.event_id AND m.particle_id = tb.particle_id)) AS n_matched,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM target_matches m WHERE m.run = runs.run
                                      AND m.event_id = tb.event_id AND m.particle_id = tb.particle_id))
           / count(*) AS efficiency
FROM tb, runs
WHERE tb.pt_lo IS NOT NULL
GROUP BY runs.run, tb.pt_lo
"""

TRACK_PURITY_SQL = with_(*FOUNDATION, TARGETS, _MATCHES) + """,
best AS (
    SELECT run, event_id, track_id, particle_id AS best_particle_id, shared AS n_shared FROM (
        SELECT *, row_number() OVER (PARTITION BY run, event_id, track_id ORDER BY shared DESC, particle_id) AS k
        FROM shared)
    WHERE k = 1
)
SELECT t.run, t.event_id, t.track_id, t.tsize AS n_hits, b.best_particle_id, coalesce(b.n_shared, 0) AS n_shared,
       coalesce(b.n_shared, 0) / t.tsize AS purity,
       coalesce(coalesce(b.n_shared, 0) > 0.5 * t.tsize AND coalesce(b.n_shared, 0) > 0.5 * n.nhits, false) AS matched
FROM tsize t
LEFT JOIN best b USING (run, event_id, track_id)
LEFT JOIN nhits n ON n.event_id = t.event_id AND n.particle_id = b.best_particle_id
"""

TRACK_PURITY_BY_ETA_SQL = with_(PARTICLES_MERGED) + f""",
per_track AS (
{TRACK_PURITY_SQL}
),
binned AS (
    SELECT t.*, CASE WHEN isfinite(p.eta_particle) THEN floor(p.eta_particle / 0.5) * 0.5 END AS eta_lo
    FROM per_track t
    LEFT JOIN particles_merged p ON p.event_id = t.event_id AND p.particle_id = t.best_particle_id
)
SELECT run, CAST(eta_lo AS DOUBLE) AS eta_lo, CAST(eta_lo + 0.5 AS DOUBLE) AS eta_hi, count(*) AS n_tracks,
       avg(purity) AS mean_purity, count(*) FILTER (WHERE matched) AS n_matched,
       count(*) FILTER (WHERE matched) / count(*) AS match_rate
FROM binned
GROUP BY run, eta_lo
"""

TRACK_QUALITY_BY_LENGTH_SQL = f"""WITH per_track AS (
{TRACK_PURITY_SQL}
)
SELECT run, n_hits, count(*) AS n_tracks, count(*) FILTER (WHERE matched) AS n_matched,
       1 - count(*) FILTER (WHERE matched) / count(*) AS fake_rate, avg(purity) AS mean_purity
FROM per_track
GROUP BY run, n_hits
"""

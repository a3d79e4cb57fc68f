"""Reference SQL of the ingestion and graph jobs in :mod:`tracksmith.jobs.graph`
and of the node-feature jobs in :mod:`tracksmith.jobs.networks`."""

from __future__ import annotations

from tracksmith.jobs.service_sql import PAIRS
from tracksmith.jobs.sql_views import (
    DOUBLETS, FOUNDATION, GROUPS, MODULE_MAP, NODES, PAIR_WINDOWS, PARTICLES_MERGED, STAND_IN_SCORES,
    TARGETS, TRUE_EDGES, VALID_HITS, pair_features, with_,
)

LOAD_HITS_SQL = with_(VALID_HITS) + "SELECT * FROM valid_hits"

LOAD_PARTICLES_SQL = with_(PARTICLES_MERGED) + "SELECT * FROM particles_merged"

CLEAN_NOISE_DUPLICATES_SQL = with_(*FOUNDATION) + "SELECT * FROM attributions"

HIT_GEOMETRY_FEATURES_SQL = with_(*FOUNDATION) + "SELECT * FROM geometry"

ENRICH_HITS_SQL = with_(*FOUNDATION, NODES) + "SELECT * FROM nodes"

EVENT_INVENTORY_SQL = """
WITH rows AS (
    SELECT event_id, hit_id, particle_id,
           NOT (coalesce(upper(trim(hardware)) IN ('PIXEL', 'STRIP'), false)
                AND coalesce(isfinite(x) AND isfinite(y) AND isfinite(z), false)) AS invalid
    FROM hits
),
per_hit AS (
    SELECT event_id, hit_id, count(DISTINCT particle_id) FILTER (WHERE particle_id <> 0) AS n_pid
    FROM rows GROUP BY event_id, hit_id
),
pids AS (SELECT DISTINCT event_id, particle_id FROM rows WHERE particle_id <> 0)
SELECT e.event_id, e.n_rows, e.n_invalid, h.n_hits, h.n_noise_hits, h.n_shared_hits,
       coalesce(p.n_particles, 0) AS n_particles, coalesce(p.n_unknown, 0) AS n_unknown_particles
FROM (SELECT event_id, count(*) AS n_rows, count(*) FILTER (WHERE invalid) AS n_invalid
      FROM rows GROUP BY event_id) e
JOIN (SELECT event_id, count(*) AS n_hits, count(*) FILTER (WHERE n_pid = 0) AS n_noise_hits,
             count(*) FILTER (WHERE n_pid >= 2) AS n_shared_hits
      FROM per_hit GROUP BY event_id) h USING (event_id)
LEFT JOIN (SELECT event_id, count(*) AS n_particles,
                  count(*) FILTER (WHERE NOT EXISTS (
                      SELECT 1 FROM particles q WHERE q.event_id = pids.event_id
                                                  AND q.particle_id = pids.particle_id)) AS n_unknown
           FROM pids GROUP BY event_id) p USING (event_id)
"""

TRUE_EDGES_SQL = with_(*FOUNDATION, GROUPS, TRUE_EDGES) + "SELECT * FROM true_edges"

UNDIRECTED_TRUE_EDGES_SQL = with_(*FOUNDATION, GROUPS, TRUE_EDGES) + """
SELECT DISTINCT event_id, src, dst FROM true_edges
UNION
SELECT DISTINCT event_id, dst, src FROM true_edges
"""

TARGET_PARTICLES_SQL = with_(*FOUNDATION, TARGETS) + "SELECT * FROM targets"

TRUTH_TRACK_LISTS_SQL = with_(*FOUNDATION) + """
SELECT a.event_id, a.particle_id, list(a.hit_id ORDER BY g.r2, a.hit_id) AS hit_ids
FROM (SELECT DISTINCT event_id, particle_id, hit_id FROM attributions WHERE particle_id <> 0) a
JOIN geometry g USING (event_id, hit_id)
GROUP BY a.event_id, a.particle_id
"""

HARD_CUT_GRAPH_SQL = with_(*FOUNDATION, TARGETS, GROUPS, TRUE_EDGES) + """,
target_hits AS (
    SELECT DISTINCT a.event_id, a.hit_id FROM attributions a
    JOIN targets t ON t.event_id = a.event_id AND t.particle_id = a.particle_id
)
SELECT e.event_id, e.src, e.dst, bool_and(e.redundant_split_edges) AS redundant
FROM true_edges e
JOIN targets t ON t.event_id = e.event_id AND t.particle_id = e.particle_id
WHERE EXISTS (SELECT 1 FROM target_hits h WHERE h.event_id = e.event_id AND h.hit_id = e.src)
  AND EXISTS (SELECT 1 FROM target_hits h WHERE h.event_id = e.event_id AND h.hit_id = e.dst)
GROUP BY e.event_id, e.src, e.dst
"""

_TRIPLET_FEATURES = ["z0", "dphi", "phi_slope", "deta"]

LEARN_MODULE_MAP_SQL = with_(*FOUNDATION, GROUPS) + f""",
learners AS (
    SELECT p.event_id, p.particle_id
    FROM particles_merged p
    JOIN (SELECT event_id, particle_id, count(DISTINCT hit_id) AS nhits FROM attributions
          WHERE particle_id <> 0 GROUP BY ALL) n USING (event_id, particle_id)
    WHERE p.pt >= 1000 AND n.nhits >= 3 AND p.pdgId NOT IN (11, -11)
),
ends AS (
    SELECT g.*, geo.x, geo.y, geo.z, geo.r, geo.phi, geo.eta
    FROM groups g JOIN learners USING (event_id, particle_id)
    JOIN geometry geo USING (event_id, hit_id)
),
instances AS (
    SELECT a.event_id, a.particle_id, a.module_id AS module1, b.module_id AS module2, c.module_id AS module3,
           f12.*, f23.*
    FROM ends a
    JOIN ends b ON b.event_id = a.event_id AND b.particle_id = a.particle_id AND b.group_idx = a.group_idx + 1
    JOIN ends c ON c.event_id = a.event_id AND c.particle_id = a.particle_id AND c.group_idx = a.group_idx + 2,
    LATERAL (SELECT {pair_features("a", "b").replace(" AS ", " AS f12_")}) f12,
    LATERAL (SELECT {pair_features("b", "c").replace(" AS ", " AS f23_")}) f23
)
SELECT module1, module2, module3,
       count(DISTINCT (event_id, particle_id)) AS occurrences,
       {", ".join(f"min(f{d}_{f}) AS {f}_{d}_min, max(f{d}_{f}) AS {f}_{d}_max"
                  for d in ("12", "23") for f in _TRIPLET_FEATURES)},
       min(f23_dydx - f12_dydx) AS diff_dydx_min, max(f23_dydx - f12_dydx) AS diff_dydx_max,
       min(f23_dzdr - f12_dzdr) AS diff_dzdr_min, max(f23_dzdr - f12_dzdr) AS diff_dzdr_max
FROM instances
GROUP BY module1, module2, module3
"""

LOAD_MODULE_MAP_SQL = with_(MODULE_MAP) + "SELECT * FROM map_good"

MODULE_MAP_COVERAGE_SQL = with_(*FOUNDATION, TARGETS, GROUPS, MODULE_MAP) + """,
tg AS (SELECT DISTINCT g.event_id, g.particle_id, g.group_idx, g.module_id
       FROM groups g JOIN targets USING (event_id, particle_id)),
trip AS (
    SELECT a.event_id, a.module_id AS m1, b.module_id AS m2, c.module_id AS m3
    FROM tg a
    JOIN tg b ON b.event_id = a.event_id AND b.particle_id = a.particle_id AND b.group_idx = a.group_idx + 1
    JOIN tg c ON c.event_id = a.event_id AND c.particle_id = a.particle_id AND c.group_idx = a.group_idx + 2
),
per AS (
    SELECT event_id, count(*) AS n_triplets,
           count(*) FILTER (WHERE EXISTS (SELECT 1 FROM map_good m WHERE m.module1 = trip.m1
                                          AND m.module2 = trip.m2 AND m.module3 = trip.m3)) AS n_covered
    FROM trip GROUP BY event_id
)
SELECT e.event_id, coalesce(per.n_triplets, 0) AS n_triplets, coalesce(per.n_covered, 0) AS n_covered,
       CASE WHEN coalesce(per.n_triplets, 0) > 0 THEN per.n_covered / per.n_triplets END AS coverage
FROM (SELECT DISTINCT event_id FROM hits) e LEFT JOIN per USING (event_id)
"""

CANDIDATES = [*FOUNDATION, NODES, MODULE_MAP, PAIR_WINDOWS, DOUBLETS]

MODULE_MAP_DOUBLETS_SQL = with_(*CANDIDATES) + "SELECT event_id, src, dst FROM doublets"

MODULE_MAP_TRIPLETS_SQL = with_(*CANDIDATES) + f""",
pairs AS (
    SELECT a.event_id, a.hit_id AS src, b.hit_id AS dst, a.module_id AS ms, b.module_id AS md,
           {pair_features("a", "b")}
    FROM nodes a
    JOIN (SELECT DISTINCT p, q FROM pair_windows) w ON w.p = a.module_id
    JOIN nodes b ON b.event_id = a.event_id AND b.module_id = w.q AND b.hit_id <> a.hit_id
),
accepted AS (
    SELECT ab.event_id, ab.src AS a, ab.dst AS b, bc.dst AS c
    FROM pairs ab
    JOIN map_good m ON m.module1 = ab.ms AND m.module2 = ab.md
    JOIN pairs bc ON bc.event_id = ab.event_id AND bc.src = ab.dst AND bc.md = m.module3 AND bc.dst <> ab.src
    WHERE ab.z0 BETWEEN m.z0_12_min AND m.z0_12_max AND ab.dphi BETWEEN m.dphi_12_min AND m.dphi_12_max
      AND ab.phi_slope BETWEEN m.phi_slope_12_min AND m.phi_slope_12_max
      AND ab.deta BETWEEN m.deta_12_min AND m.deta_12_max
      AND bc.z0 BETWEEN m.z0_23_min AND m.z0_23_max AND bc.dphi BETWEEN m.dphi_23_min AND m.dphi_23_max
      AND bc.phi_slope BETWEEN m.phi_slope_23_min AND m.phi_slope_23_max
      AND bc.deta BETWEEN m.deta_23_min AND m.deta_23_max
      AND bc.dydx - ab.dydx BETWEEN m.diff_dydx_min AND m.diff_dydx_max
      AND bc.dzdr - ab.dzdr BETWEEN m.diff_dzdr_min AND m.diff_dzdr_max
)
SELECT DISTINCT event_id, a AS src, b AS dst FROM accepted
UNION
SELECT DISTINCT event_id, b AS src, c AS dst FROM accepted
"""

CANDIDATE_EDGE_FEATURES_SQL = with_(*CANDIDATES) + """
SELECT event_id, src, dst, dr, dz, deta, dphi, phi_slope, z0 FROM doublets
"""

LABEL_CANDIDATE_EDGES_SQL = with_(*CANDIDATES, TARGETS, GROUPS, TRUE_EDGES) + """,
cand AS (SELECT DISTINCT event_id, least(src, dst) AS hit_lo, greatest(src, dst) AS hit_hi FROM doublets),
truth AS (
    SELECT e.event_id, least(e.src, e.dst) AS hit_lo, greatest(e.src, e.dst) AS hit_hi,
           bool_or(t.particle_id IS NOT NULL) AS target
    FROM true_edges e
    LEFT JOIN targets t ON t.event_id = e.event_id AND t.particle_id = e.particle_id
    GROUP BY ALL
)
SELECT coalesce(c.event_id, t.event_id) AS event_id, coalesce(c.hit_lo, t.hit_lo) AS hit_lo,
       coalesce(c.hit_hi, t.hit_hi) AS hit_hi, c.event_id IS NOT NULL AS in_candidates,
       t.event_id IS NOT NULL AS in_truth, coalesce(t.target, false) AS target
FROM cand c FULL OUTER JOIN truth t
  ON c.event_id = t.event_id AND c.hit_lo = t.hit_lo AND c.hit_hi = t.hit_hi
"""

EDGE_ADJACENCY_SQL = with_(*CANDIDATES) + """
SELECT event_id, dst, list(DISTINCT src ORDER BY src) AS srcs, CAST(count(DISTINCT src) AS INTEGER) AS in_degree
FROM doublets GROUP BY event_id, dst
"""

STAND_IN_EDGE_SCORES_SQL = with_(*CANDIDATES, STAND_IN_SCORES) + """
SELECT event_id, src, dst, score, coalesce(score > 0.5, false) AS kept FROM scores
"""

# Components of the kept edges by reachability: every hit reaches every
# other hit of its component, and its label is the smallest hit it reaches.
_COMPONENTS = """kept AS (
    SELECT event_id, src AS u, dst AS v FROM scores WHERE score > {cut} AND NOT isnan(score)
    UNION SELECT event_id, dst, src FROM scores WHERE score > {cut} AND NOT isnan(score)
),
reach(event_id, hit_id, other) AS (
    SELECT event_id, u, u FROM kept
    UNION
    SELECT r.event_id, r.hit_id, k.v FROM reach r JOIN kept k ON k.event_id = r.event_id AND k.u = r.other
),
roots AS (SELECT event_id, hit_id, min(other) AS root FROM reach GROUP BY event_id, hit_id),
labels AS (
    SELECT event_id, hit_id, dense_rank() OVER (PARTITION BY event_id ORDER BY root) - 1 AS track_id
    FROM roots
)"""


def _recursive(sql: str) -> str:
    return sql.replace("WITH ", "WITH RECURSIVE ", 1)


CONNECTED_COMPONENT_LABELS_SQL = _recursive(
    with_(*CANDIDATES, STAND_IN_SCORES, _COMPONENTS.format(cut=0.5)) + """
SELECT n.event_id, n.hit_id, coalesce(l.track_id, -1) AS track_id
FROM nodes n LEFT JOIN labels l USING (event_id, hit_id)
""")

RECONSTRUCT_TRACKS_STAND_IN_SQL = _recursive(
    with_(*CANDIDATES, STAND_IN_SCORES, _COMPONENTS.format(cut=0.5)) + """
SELECT l.event_id, l.track_id + 1 AS track_id, list(l.hit_id ORDER BY n.r2, l.hit_id) AS hit_ids
FROM labels l JOIN nodes n USING (event_id, hit_id)
GROUP BY l.event_id, l.track_id
""")

# Stand-in node vectors of the feature jobs: (r / 1000, phi / pi, z / 1000).
_STAND_IN_VECTORS = """vec AS (SELECT event_id, hit_id, r / 1000 AS v0, phi / pi() AS v1, z / 1000 AS v2 FROM nodes)"""

LAYER_NORM_RELU_FEATURES_SQL = with_(*FOUNDATION, NODES, _STAND_IN_VECTORS) + """,
m AS (SELECT *, (v0 + v1 + v2) / 3 AS mu FROM vec),
s AS (SELECT *, sqrt(((v0 - mu) ^ 2 + (v1 - mu) ^ 2 + (v2 - mu) ^ 2) / 3 + 1e-5) AS sd FROM m)
SELECT event_id, hit_id, greatest((v0 - mu) / sd, 0) AS f_r, greatest((v1 - mu) / sd, 0) AS f_phi,
       greatest((v2 - mu) / sd, 0) AS f_z
FROM s
"""

NEIGHBOUR_MEAN_FEATURES_SQL = with_(*CANDIDATES, _STAND_IN_VECTORS) + """,
inn AS (SELECT DISTINCT event_id, src, dst FROM doublets),
agg AS (
    SELECT i.event_id, i.dst AS hit_id, avg(v.v0) AS mean_r, avg(v.v1) AS mean_phi, avg(v.v2) AS mean_z,
           count(*) AS n_neighbours
    FROM inn i JOIN vec v ON v.event_id = i.event_id AND v.hit_id = i.src
    GROUP BY ALL
)
SELECT n.event_id, n.hit_id, coalesce(a.mean_r, 0) AS mean_r, coalesce(a.mean_phi, 0) AS mean_phi,
       coalesce(a.mean_z, 0) AS mean_z, coalesce(a.n_neighbours, 0) AS n_neighbours
FROM nodes n LEFT JOIN agg a USING (event_id, hit_id)
"""

# Radius graph of the stand-in vectors (x, y, z) / 1000 within 0.02.
_RADIUS_PAIRS = """pts AS (SELECT event_id, hit_id, r2, x / 1000 AS v0, y / 1000 AS v1, z / 1000 AS v2 FROM nodes),
near AS (
    SELECT a.event_id, a.hit_id AS a_id, a.r2 AS a_r2, b.hit_id AS b_id, b.r2 AS b_r2,
           sqrt((a.v0 - b.v0) ^ 2 + (a.v1 - b.v1) ^ 2 + (a.v2 - b.v2) ^ 2) AS distance
    FROM pts a JOIN pts b ON a.event_id = b.event_id AND a.hit_id <> b.hit_id
       AND abs(a.v0 - b.v0) <= 0.02 AND abs(a.v1 - b.v1) <= 0.02 AND abs(a.v2 - b.v2) <= 0.02
    WHERE sqrt((a.v0 - b.v0) ^ 2 + (a.v1 - b.v1) ^ 2 + (a.v2 - b.v2) ^ 2) <= 0.02
)"""

_ORIENTED = """SELECT DISTINCT event_id,
       CASE WHEN (a_r2, a_id) < (b_r2, b_id) THEN a_id ELSE b_id END AS src,
       CASE WHEN (a_r2, a_id) < (b_r2, b_id) THEN b_id ELSE a_id END AS dst, distance"""

RADIUS_NEIGHBOUR_EDGES_SQL = with_(*FOUNDATION, NODES, _RADIUS_PAIRS) + _ORIENTED + """
FROM (SELECT *, row_number() OVER (PARTITION BY event_id, a_id ORDER BY distance, b_id) AS k FROM near)
WHERE k <= 1000
"""

APPROX_RADIUS_NEIGHBOUR_EDGES_SQL = with_(*FOUNDATION, NODES, _RADIUS_PAIRS) + _ORIENTED + " FROM near"

# Weights of the small networks, row-major: W[i][j] is values[i * n_out + j + 1].
_WEIGHTS = """w AS (
    SELECT tensor, any_value(values) AS v, any_value(shape) AS shape
    FROM model_params WHERE model = '{model}' GROUP BY tensor
),
scaled AS (
    SELECT n.event_id, n.hit_id, [n.r / s.v[1], n.phi / s.v[2], n.z / s.v[3]] AS u
    FROM nodes n, (SELECT v FROM w WHERE tensor = 'node_scales') s
)"""


def _dense(x: str, weight: str, bias: str, n_in: int, n_out: int) -> str:
    """``x @ W + b`` as a list expression, for W of shape [n_in, n_out]."""
    return (f"list_transform(range(1, {n_out + 1}), lambda j: {bias}[j] + "
            f"list_sum(list_transform(range(1, {n_in + 1}), lambda i: {x}[i] * {weight}[(i - 1) * {n_out} + j])))")


EMBED_HITS_SQL = with_(*FOUNDATION, NODES, _WEIGHTS.format(model="embedding")) + f""",
p AS (SELECT
    (SELECT v FROM w WHERE tensor = 'layer0.weight') AS w0, (SELECT v FROM w WHERE tensor = 'layer0.bias') AS b0,
    (SELECT v FROM w WHERE tensor = 'layer1.weight') AS w1, (SELECT v FROM w WHERE tensor = 'layer1.bias') AS b1),
h AS (SELECT s.event_id, s.hit_id,
             list_transform({_dense("s.u", "p.w0", "p.b0", 3, 16)}, lambda t: greatest(t, 0)) AS h, p.w1, p.b1
      FROM scaled s, p),
e AS (SELECT event_id, hit_id, {_dense("h", "w1", "b1", 16, 8)} AS e FROM h)
SELECT event_id, hit_id,
       CASE WHEN sqrt(list_sum(list_transform(e, lambda t: t * t))) > 0
            THEN list_transform(e, lambda t: t / sqrt(list_sum(list_transform(e, lambda q: q * q)))) END
           AS embedding
FROM e
"""

SAGE_CONV_LAYER_SQL = with_(*CANDIDATES, _WEIGHTS.format(model="filter")) + f""",
p AS (SELECT
    (SELECT v FROM w WHERE tensor = 'conv0.self') AS ws, (SELECT v FROM w WHERE tensor = 'conv0.nbr') AS wn,
    (SELECT v FROM w WHERE tensor = 'conv0.bias') AS b),
inn AS (SELECT DISTINCT event_id, src, dst FROM doublets),
mean AS (
    SELECT i.event_id, i.dst AS hit_id, [avg(s.u[1]), avg(s.u[2]), avg(s.u[3])] AS m
    FROM inn i JOIN scaled s ON s.event_id = i.event_id AND s.hit_id = i.src
    GROUP BY ALL
),
x AS (SELECT s.event_id, s.hit_id, s.u, coalesce(m.m, [0.0, 0.0, 0.0]) AS m, p.ws, p.wn, p.b
      FROM scaled s LEFT JOIN mean m USING (event_id, hit_id), p)
SELECT event_id, hit_id,
       list_transform(range(1, 9), lambda j: b[j]
           + list_sum(list_transform(range(1, 4), lambda i: u[i] * ws[(i - 1) * 8 + j]))
           + list_sum(list_transform(range(1, 4), lambda i: m[i] * wn[(i - 1) * 8 + j]))) AS h
FROM x
"""

NOISY_MODULES_SQL = with_(*FOUNDATION, NODES) + """,
per AS (
    SELECT module_id, count(DISTINCT event_id) AS n_events, count(*) AS n_hits,
           count(*) FILTER (WHERE particle_id = 0) AS n_noise_hits
    FROM nodes GROUP BY module_id
),
mean AS (SELECT sum(n_hits) / sum(n_events) AS m FROM per)
SELECT module_id, n_events, n_hits, n_noise_hits, n_noise_hits / n_hits AS noise_fraction,
       n_hits / n_events AS hits_per_event, (n_hits / n_events) / m AS occupancy_ratio,
       n_noise_hits / n_hits >= 0.5 AND (n_hits / n_events) / m >= 10 AS noisy
FROM per, mean
"""

REFRESH_EVENT_GRAPHS_SQL = with_(*FOUNDATION, NODES, GROUPS, TRUE_EDGES, PAIRS) + r""",
changed AS (
    SELECT CAST(regexp_extract(path, 'event([0-9]{9})-[a-z]+\.[a-z]+$', 1) AS BIGINT) AS event_id,
           max(modified_at) FILTER (WHERE regexp_matches(path, '(^|/)event[0-9]{9}-(truth|particles)\.csv$')) AS raw_at,
           max(modified_at) FILTER (WHERE regexp_matches(path, '(^|/)event[0-9]{9}-graph\.pyg$')) AS graph_at
    FROM event_files
    WHERE size_bytes > 0 AND regexp_matches(path, '(^|/)event[0-9]{9}-((truth|particles)\.csv|graph\.pyg)$')
    GROUP BY ALL
)
SELECT event_id, split, CASE WHEN graph_at IS NULL THEN 'missing' ELSE 'stale' END AS reason,
       (SELECT count(*) FROM nodes n WHERE n.event_id = p.event_id) AS n_nodes,
       (SELECT count(*) FROM true_edges t WHERE t.event_id = p.event_id) AS n_true_edges
FROM pairs p JOIN changed USING (event_id)
WHERE paired AND (graph_at IS NULL OR graph_at < raw_at)
"""

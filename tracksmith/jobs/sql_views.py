"""Common table expressions shared by the reference SQL of the jobs.

Each jobs module keeps, next to its Spark code, plain SQL that states what a
job returns over the raw tables (registered as views under their table
names).  The SQL is written for DuckDB and is used by the test-suite to check
the Spark jobs on small data; it is deliberately direct (window functions,
self-joins, recursive queries) rather than scalable.

The fragments below are the derived inputs most jobs start from; ``with_``
joins the ones a query needs into one WITH clause.
"""

from __future__ import annotations

from tracksmith import schemas

HIT_NAMES = ["event_id"] + [n for n, _ in schemas.HIT_COLUMNS]
PARTICLE_VALUES = [n for n, _ in schemas.PARTICLE_COLUMNS if n != "particle_id"]

VALID_HITS = f"""valid_hits AS (
    SELECT DISTINCT {", ".join("upper(trim(hardware)) AS hardware" if n == "hardware" else n for n in HIT_NAMES)}
    FROM hits
    WHERE upper(trim(hardware)) IN ('PIXEL', 'STRIP')
      AND isfinite(x) AND isfinite(y) AND isfinite(z)
)"""

PARTICLES_MERGED = f"""particles_merged AS (
    SELECT event_id, particle_id,
           {", ".join(f"min({c}) AS {'eta_particle' if c == 'eta' else c}" for c in PARTICLE_VALUES)}
    FROM particles
    GROUP BY event_id, particle_id
    HAVING {" AND ".join(f"count(DISTINCT {c}) <= 1" for c in PARTICLE_VALUES)}
)"""

ATTRIBUTIONS = """attributions AS (
    SELECT DISTINCT event_id, hit_id, particle_id
    FROM (SELECT event_id, hit_id, particle_id,
                 bool_or(particle_id <> 0) OVER (PARTITION BY event_id, hit_id) AS has_signal
          FROM valid_hits)
    WHERE particle_id <> 0 OR NOT has_signal
)"""

GEOMETRY = """positions AS (
    SELECT event_id, hit_id, x, y, z
    FROM (SELECT event_id, hit_id, x, y, z,
                 row_number() OVER (PARTITION BY event_id, hit_id ORDER BY particle_id, x, y, z) AS rn
          FROM valid_hits)
    WHERE rn = 1
),
geometry AS (
    SELECT event_id, hit_id, x, y, z, r, atan2(y, x) AS phi,
           CASE WHEN r = 0 AND z >= 0 THEN 'inf'::DOUBLE ELSE -ln(tan(atan2(r, z) / 2)) END AS eta,
           r * r + z * z AS r2
    FROM (SELECT *, sqrt(x * x + y * y) AS r FROM positions)
)"""

NHITS = """nhits AS (
    SELECT event_id, particle_id, count(DISTINCT hit_id) AS nhits
    FROM attributions WHERE particle_id <> 0
    GROUP BY event_id, particle_id
)"""

NODES = """chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id, hit_id
                                     ORDER BY particle_id = 0, particle_id, x, y, z,
                                              module_id, hardware, barrel_endcap) AS rn
        FROM valid_hits)
    WHERE rn = 1
),
nodes AS (
    SELECT c.event_id, c.hit_id, c.particle_id, c.module_id, c.hardware,
           CAST(CASE WHEN c.hardware = 'PIXEL' AND c.barrel_endcap = -2 THEN 1
                     WHEN c.hardware = 'STRIP' AND c.barrel_endcap = -2 THEN 2
                     WHEN c.hardware = 'PIXEL' AND c.barrel_endcap = 0 THEN 3
                     WHEN c.hardware = 'STRIP' AND c.barrel_endcap = 0 THEN 4
                     WHEN c.hardware = 'PIXEL' AND c.barrel_endcap = 2 THEN 5
                     WHEN c.hardware = 'STRIP' AND c.barrel_endcap = 2 THEN 6 END AS BIGINT) AS region,
           c.x, c.y, c.z, g.r, g.phi, g.eta, g.r2,
           p.pt, p.eta_particle, p.pdgId, p.barcode < 200000 AS "primary",
           CASE WHEN p.particle_id IS NOT NULL THEN n.nhits END AS nhits
    FROM chosen c
    JOIN geometry g ON g.event_id = c.event_id AND g.hit_id = c.hit_id
    LEFT JOIN particles_merged p
           ON c.particle_id <> 0 AND p.event_id = c.event_id AND p.particle_id = c.particle_id
    LEFT JOIN nhits n ON n.event_id = c.event_id AND n.particle_id = c.particle_id
)"""

TARGETS = """targets AS (
    SELECT p.event_id, p.particle_id, p.pt, p.eta_particle, coalesce(n.nhits, 0) AS nhits
    FROM particles_merged p
    LEFT JOIN nhits n ON n.event_id = p.event_id AND n.particle_id = p.particle_id
    WHERE p.pt >= 1000 AND coalesce(n.nhits, 0) >= 3 AND p.barcode < 200000
      AND p.pdgId NOT IN (11, -11)
)"""

# Module groups of every particle: a hit's module is the lowest over its rows
# for that particle; groups are ordered by the least squared distance of a
# member from the particle's vertex (the origin when the particle is unknown).
GROUPS = """members AS (
    SELECT h.event_id, h.particle_id, h.hit_id, min(h.module_id) AS module_id
    FROM valid_hits h WHERE h.particle_id <> 0
    GROUP BY h.event_id, h.particle_id, h.hit_id
),
member_d2 AS (
    SELECT m.*, g.x, g.y, g.z,
           (g.x - coalesce(p.vx, 0)) ^ 2 + (g.y - coalesce(p.vy, 0)) ^ 2 + (g.z - coalesce(p.vz, 0)) ^ 2 AS d2
    FROM members m
    JOIN geometry g ON g.event_id = m.event_id AND g.hit_id = m.hit_id
    LEFT JOIN particles_merged p ON p.event_id = m.event_id AND p.particle_id = m.particle_id
),
group_order AS (
    SELECT event_id, particle_id, module_id,
           row_number() OVER (PARTITION BY event_id, particle_id ORDER BY min(d2), module_id) AS group_idx
    FROM member_d2 GROUP BY event_id, particle_id, module_id
),
groups AS (
    SELECT m.event_id, m.particle_id, m.hit_id, m.module_id, o.group_idx
    FROM members m JOIN group_order o USING (event_id, particle_id, module_id)
)"""

TRUE_EDGES = """true_edges AS (
    SELECT event_id, particle_id, src, dst,
           row_number() OVER (PARTITION BY event_id, particle_id, group_idx ORDER BY src, dst) > 1
               AS redundant_split_edges
    FROM (SELECT a.event_id, a.particle_id, a.group_idx, a.hit_id AS src, b.hit_id AS dst
          FROM groups a JOIN groups b
            ON a.event_id = b.event_id AND a.particle_id = b.particle_id AND b.group_idx = a.group_idx + 1)
)"""

MODULE_MAP = """map_rows AS (SELECT DISTINCT * FROM module_map),
map_checked AS (
    SELECT *, NOT (
        z0_12_min <= z0_12_max AND dphi_12_min <= dphi_12_max AND phi_slope_12_min <= phi_slope_12_max
        AND deta_12_min <= deta_12_max AND z0_23_min <= z0_23_max AND dphi_23_min <= dphi_23_max
        AND phi_slope_23_min <= phi_slope_23_max AND deta_23_min <= deta_23_max
        AND diff_dydx_min <= diff_dydx_max AND diff_dzdr_min <= diff_dzdr_max
        AND NOT (isnan(z0_12_min) OR isnan(z0_12_max) OR isnan(dphi_12_min) OR isnan(dphi_12_max)
                 OR isnan(phi_slope_12_min) OR isnan(phi_slope_12_max) OR isnan(deta_12_min)
                 OR isnan(deta_12_max) OR isnan(z0_23_min) OR isnan(z0_23_max) OR isnan(dphi_23_min)
                 OR isnan(dphi_23_max) OR isnan(phi_slope_23_min) OR isnan(phi_slope_23_max)
                 OR isnan(deta_23_min) OR isnan(deta_23_max) OR isnan(diff_dydx_min)
                 OR isnan(diff_dydx_max) OR isnan(diff_dzdr_min) OR isnan(diff_dzdr_max))) AS bad
    FROM map_rows
),
map_good AS (
    SELECT * EXCLUDE (bad, n_rows, any_bad) FROM (
        SELECT *, count(*) OVER (PARTITION BY module1, module2, module3) AS n_rows,
               bool_or(bad) OVER (PARTITION BY module1, module2, module3) AS any_bad
        FROM map_checked)
    WHERE n_rows = 1 AND NOT any_bad
)"""

# Doublet features of hit pairs (i, j) = (src, dst): outer minus inner,
# dphi wrapped to [-pi, pi), slopes NULL where undefined.
def pair_features(i: str, j: str) -> str:
    wrapped = (f"({j}.phi - {i}.phi + pi()) - 2 * pi() * floor(({j}.phi - {i}.phi + pi()) / (2 * pi())) - pi()")
    dr = f"({j}.r - {i}.r)"
    dz = f"({j}.z - {i}.z)"
    return (f"{dr} AS dr, {dz} AS dz, {j}.eta - {i}.eta AS deta, {wrapped} AS dphi, "
            f"CASE WHEN {dr} <> 0 THEN ({wrapped}) / {dr} END AS phi_slope, "
            f"CASE WHEN {dr} <> 0 THEN {i}.z - {i}.r * {dz} / {dr} END AS z0, "
            f"CASE WHEN {j}.x - {i}.x <> 0 THEN ({j}.y - {i}.y) / ({j}.x - {i}.x) END AS dydx, "
            f"CASE WHEN {dr} <> 0 THEN {dz} / {dr} END AS dzdr")


PAIR_WINDOWS = """pair_windows AS (
    SELECT p, q, min(z0_min) AS z0_min, max(z0_max) AS z0_max, min(dphi_min) AS dphi_min,
           max(dphi_max) AS dphi_max, min(phi_slope_min) AS phi_slope_min,
           max(phi_slope_max) AS phi_slope_max, min(deta_min) AS deta_min, max(deta_max) AS deta_max
    FROM (SELECT module1 AS p, module2 AS q, z0_12_min AS z0_min, z0_12_max AS z0_max,
                 dphi_12_min AS dphi_min, dphi_12_max AS dphi_max, phi_slope_12_min AS phi_slope_min,
                 phi_slope_12_max AS phi_slope_max, deta_12_min AS deta_min, deta_12_max AS deta_max
          FROM map_good
          UNION ALL
          SELECT module2, module3, z0_23_min, z0_23_max, dphi_23_min, dphi_23_max, phi_slope_23_min,
                 phi_slope_23_max, deta_23_min, deta_23_max
          FROM map_good)
    GROUP BY p, q
)"""

DOUBLETS = f"""doublet_pairs AS (
    SELECT a.event_id, a.hit_id AS src, b.hit_id AS dst, a.module_id AS src_module, b.module_id AS dst_module,
           {pair_features("a", "b")}, w.*
    FROM nodes a
    JOIN pair_windows w ON w.p = a.module_id
    JOIN nodes b ON b.event_id = a.event_id AND b.module_id = w.q AND b.hit_id <> a.hit_id
),
doublets AS (
    SELECT * FROM doublet_pairs
    WHERE z0 BETWEEN z0_min AND z0_max AND dphi BETWEEN dphi_min AND dphi_max
      AND phi_slope BETWEEN phi_slope_min AND phi_slope_max AND deta BETWEEN deta_min AND deta_max
)"""

STAND_IN_SCORES = """scores AS (
    SELECT d.event_id, d.src, d.dst,
           CASE WHEN a.r <> 0 AND b.r <> 0 THEN
               1 / (1 + exp(-(4.05 - 50 * abs(d.dphi) - 100 * abs(a.z / a.r - b.z / b.r)))) END AS score
    FROM doublets d
    JOIN nodes a ON a.event_id = d.event_id AND a.hit_id = d.src
    JOIN nodes b ON b.event_id = d.event_id AND b.hit_id = d.dst
)"""

FOUNDATION = [VALID_HITS, PARTICLES_MERGED, ATTRIBUTIONS, GEOMETRY, NHITS]


def with_(*parts: str) -> str:
    """A WITH clause of the given fragments, in order."""
    return "WITH " + ",\n".join(parts) + "\n"

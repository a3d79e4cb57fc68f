"""Column layouts of the tables the jobs read and write.

The hit and particle layouts are positional in packed service requests, so the
order of these lists is part of the data format.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, D, S = T.LongType(), T.DoubleType(), T.StringType()

# Hit columns in their positional order (packed requests use these positions).
HIT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("hardware", S), ("barrel_endcap", L), ("layer_disk", L), ("eta_module", L),
    ("phi_module", L), ("module_id", L), ("region", D), ("hit_id", L),
    ("x", D), ("y", D), ("z", D), ("particle_id", L),
    ("cluster_index_1", L), ("cluster_x_1", D), ("cluster_y_1", D), ("cluster_z_1", D),
    ("cluster_index_2", L), ("cluster_x_2", D), ("cluster_y_2", D), ("cluster_z_2", D),
]

# Particle columns in their positional order.
PARTICLE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("particle_id", L), ("subevent", L), ("barcode", L),
    ("px", D), ("py", D), ("pz", D), ("pt", D), ("eta", D),
    ("vx", D), ("vy", D), ("vz", D), ("radius", D),
    ("status", L), ("charge", D), ("pdgId", L),
]

HIT_SCHEMA = T.StructType([T.StructField("event_id", L)] + [T.StructField(n, t) for n, t in HIT_COLUMNS])
PARTICLE_SCHEMA = T.StructType([T.StructField("event_id", L)] + [T.StructField(n, t) for n, t in PARTICLE_COLUMNS])

# Region label of each (hardware, barrel_endcap): pixel 1/3/5 and strip 2/4/6
# for the negative end-cap, the barrel and the positive end-cap.
REGION_LABELS: list[tuple[str, int, int]] = [
    ("PIXEL", -2, 1), ("STRIP", -2, 2),
    ("PIXEL", 0, 3), ("STRIP", 0, 4),
    ("PIXEL", 2, 5), ("STRIP", 2, 6),
]

# Hardware codes in packed requests.
HARDWARE_CODES: dict[str, int] = {"PIXEL": 0, "STRIP": 1}

# The two doublets of a module-map triplet and the windowed features of each.
DOUBLET_FEATURES = ["z0", "dphi", "phi_slope", "deta"]
DOUBLETS = ["12", "23"]
TRIPLET_FEATURES = ["diff_dydx", "diff_dzdr"]

MODULE_MAP_COLUMNS: list[str] = (
    ["module1", "module2", "module3", "occurrences"]
    + [f"{f}_{d}_{b}" for d in DOUBLETS for f in DOUBLET_FEATURES for b in ("min", "max")]
    + [f"{f}_{b}" for f in TRIPLET_FEATURES for b in ("min", "max")]
)
MODULE_MAP_SCHEMA = T.StructType(
    [T.StructField(c, L if c in ("module1", "module2", "module3", "occurrences") else D)
     for c in MODULE_MAP_COLUMNS]
)

# Stages of one request through the inference service, in order.
SERVICE_STAGES = [
    "client_send", "network", "server_queue", "compute_input",
    "compute_infer", "compute_output", "client_recv",
]

NODE_COLUMNS = [
    "event_id", "hit_id", "particle_id", "module_id", "hardware", "region",
    "x", "y", "z", "r", "phi", "eta", "r2",
    "pt", "eta_particle", "pdgId", "primary", "nhits",
]

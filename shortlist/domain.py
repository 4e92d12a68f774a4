"""Column names and defaults shared across the library."""

# Column names. Each job is a ranking group, and its candidates are the items to rank.
JOB_ID = "codigo_vaga"
CANDIDATE_ID = "codigo_candidato"
APPLICATION_KEY = [JOB_ID, CANDIDATE_ID]
LABEL = "target_rank"

# Content hash of a merged application. Distinguishes rows with the same (job, candidate) key.
ROW_HASH = "row_hash"

SPLIT = "split"
TRAIN, VAL, TEST = "train", "val", "test"

SEED = 1993

# Text embedding dimension, and the number of principal components to retain.
EMBEDDING_DIM = 384
PCA_COMPONENTS = 75

# Maps each embedding column to its join key, the id of the entity it describes.
EMBEDDING_JOIN_KEYS = {"emb_cv": CANDIDATE_ID, "emb_vaga": JOB_ID}

# Sentinel values for missing features.
MISSING_TEXT = "Indefinido"
MISSING_NUMBER = -999

# Shortlist length, also used as the cutoff for ranking metrics.
TOP_N = 5

# An application is relevant if its label exceeds this threshold.
RELEVANCE_THRESHOLD = 0.2

"""``python -m dockledger.llm JOB DATA`` runs one corpus job with the standard CLI flags."""

import sys

from dockledger.cli import main
from dockledger.llm import queries

JOBS = (
    queries.language_model_scores,
    queries.quality_rule_verdicts,
    queries.mixture_shards,
    queries.license_matches,
    queries.quality_scores,
    queries.simhash_groups,
    queries.sampled_segmentations,
    queries.repeated_passages,
    queries.packed_pieces,
    queries.nearest_embeddings,
)

if __name__ == "__main__":
    sys.exit(main(offered={job.__name__: job for job in JOBS}))

"""End-to-end jobs: cleaning, labelling, backfills, reports and model training."""

"""Jobs of the pipeline: loading, curation, reports, analyses and audits."""

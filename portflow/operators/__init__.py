"""DataFrame-to-DataFrame building blocks: facts, versions, intervals, reports, sketches."""

"""DataFrame-to-DataFrame operators: star builders, keys, quality checks, sessions,
sketches, graph and model steps. None of them writes; the jobs in ``encore.plans`` do."""

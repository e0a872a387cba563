"""DataFrame-to-DataFrame transformations. Operators do not read sources or publish outputs themselves."""

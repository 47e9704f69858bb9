"""Feature engineering and tree ensembles, using MLlib or, for large training sets, histogram-based training."""

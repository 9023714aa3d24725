"""Credit applications: validation, preprocessing, feature profiling, binning and sampling."""

"""DataFrame -> DataFrame building blocks: labelling, overlay, ranks, thresholds."""

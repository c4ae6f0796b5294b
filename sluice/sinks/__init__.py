"""Output shapes and writers: time-series points, index documents, topic folders and
routed write results."""

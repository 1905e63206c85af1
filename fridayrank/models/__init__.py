"""Model training, selection and ensembling."""

"""Models trained on historical shop data. Predictive models are trained only on rows before a cutoff."""

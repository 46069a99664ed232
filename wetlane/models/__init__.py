"""Statistical models. Predictive models are trained only on accidents before a cutoff date."""

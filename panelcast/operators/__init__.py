"""DataFrame operators: panels, features, profiles, splits, encoders, models and audits."""

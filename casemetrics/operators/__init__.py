"""DataFrame-to-DataFrame operators; they return lazy plans and never change session settings."""

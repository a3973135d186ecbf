"""Train, validate, store, apply and explain fraud models."""

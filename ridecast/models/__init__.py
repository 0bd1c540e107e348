"""Training, saving and applying duration models."""

"""The trial's jobs and analyses, composed from the operators and models."""

"""Business reports over cleared transactions."""

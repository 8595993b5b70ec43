"""Machine learning models that predict bookkeeping categories, column policies and daily load volume."""

"""Building text training data at scale: scoring, cleaning, counting, formatting, archiving and mixing documents."""

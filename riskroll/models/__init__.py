"""MLlib training, tuning, scoring and model inspection."""

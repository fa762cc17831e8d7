"""Point-in-time and change history jobs based on the retained full extracts."""

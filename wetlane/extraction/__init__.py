"""Weather extraction: request planning, API calls, response parsing and progress tracking."""

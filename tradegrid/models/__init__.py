"""Statistical models fitted to the feeds: effects, segments, risks and forecasts."""

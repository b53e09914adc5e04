"""Player analytics: season statistics, careers, teammates and identity resolution."""

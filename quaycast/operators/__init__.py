"""DataFrame-to-DataFrame operators over keyed operational time series."""

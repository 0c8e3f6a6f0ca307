"""DataFrame-to-DataFrame operators over keyed monthly series."""

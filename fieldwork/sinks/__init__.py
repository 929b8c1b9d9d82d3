"""Writers: key/value text, merged single-file exports and KML maps."""

"""RSVP analytics by region and venue."""

"""Test suite for ticketlake."""

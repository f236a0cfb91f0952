"""Read-only reports on contacts, their synced profiles and sync health."""

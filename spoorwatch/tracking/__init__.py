"""Visit analytics on the app and web tracking log: purchase funnels and sequence mining."""

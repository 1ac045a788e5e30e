WITH given_air AS ${air_days}
FROM ${filled_panel}

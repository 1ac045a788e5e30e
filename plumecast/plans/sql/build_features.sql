WITH given_panel AS ${history_panel}, given_scaler AS ${fit_scaler}
FROM ${panel_features}

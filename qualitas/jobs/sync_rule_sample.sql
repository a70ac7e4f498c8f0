-- Item 14's sample over its rule's earliest window, 20240310 to 20240310.
select trade_id, amount, status from trade_flow where dt between '20240310' and '20240310'
